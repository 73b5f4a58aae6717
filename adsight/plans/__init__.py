"""Jobs: each reads the tables it needs from a data folder and returns a DataFrame.

A data folder holds one `<table>.parquet` per table.  Jobs whose purpose
includes storing a result write it under a fresh folder below the session's
checkpoint root and return the stored rows read back.
"""
