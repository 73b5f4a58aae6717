"""The typed ad-event layout and the device-ID priority shared by all jobs."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, D = "string", "int", "double"

# The 85 columns of the typed bidding log, in log (field) order, with their types.
EVENT_COLUMNS: list[tuple[str, str]] = [
    ("sessionid", S), ("advertisersid", I), ("adorderid", I), ("adcreativeid", I),
    ("adplatformproviderid", I), ("sdkversion", S), ("adplatformkey", S),
    ("putinmodeltype", I), ("requestmode", I), ("adprice", D), ("adppprice", D),
    ("requestdate", S), ("ip", S), ("appid", S), ("appname", S), ("uuid", S),
    ("device", S), ("client", I), ("osversion", S), ("density", S), ("pw", I),
    ("ph", I), ("long", S), ("lat", S), ("provincename", S), ("cityname", S),
    ("ispid", I), ("ispname", S), ("networkmannerid", I), ("networkmannername", S),
    ("iseffective", I), ("isbilling", I), ("adspacetype", I), ("adspacetypename", S),
    ("devicetype", I), ("processnode", I), ("apptype", I), ("district", S),
    ("paymode", I), ("isbid", I), ("bidprice", D), ("winprice", D), ("iswin", I),
    ("cur", S), ("rate", D), ("cnywinprice", D), ("imei", S), ("mac", S),
    ("idfa", S), ("openudid", S), ("androidid", S), ("rtbprovince", S),
    ("rtbcity", S), ("rtbdistrict", S), ("rtbstreet", S), ("storeurl", S),
    ("realip", S), ("isqualityapp", I), ("bidfloor", D), ("aw", I), ("ah", I),
    ("imeimd5", S), ("macmd5", S), ("idfamd5", S), ("openudidmd5", S),
    ("androididmd5", S), ("imeisha1", S), ("macsha1", S), ("idfasha1", S),
    ("openudidsha1", S), ("androididsha1", S), ("uuidunknow", S), ("userid", S),
    ("iptype", I), ("initbidprice", D), ("adpayment", D), ("agentrate", D),
    ("lomarkrate", D), ("adxrate", D), ("title", S), ("keywords", S),
    ("tagid", S), ("callbackdate", S), ("channelid", S), ("mediatype", I),
]

N_FIELDS = len(EVENT_COLUMNS)

_TYPES = {S: T.StringType(), I: T.IntegerType(), D: T.DoubleType()}

EVENT_SCHEMA = T.StructType([T.StructField(n, _TYPES[t], True) for n, t in EVENT_COLUMNS])

# Device-ID columns in priority order with their kind prefixes: the raw IDs,
# then the md5 digests, then the sha1 digests, each in the kind order
# imei, mac, openudid, androidid, idfa.
ID_COLUMNS: list[tuple[str, str]] = [
    ("imei", "IM"), ("mac", "MC"), ("openudid", "OD"), ("androidid", "AD"), ("idfa", "ID"),
    ("imeimd5", "IMM"), ("macmd5", "MCM"), ("openudidmd5", "ODM"), ("androididmd5", "ADM"), ("idfamd5", "IDM"),
    ("imeisha1", "IMS"), ("macsha1", "MCS"), ("openudidsha1", "ODS"), ("androididsha1", "ADS"), ("idfasha1", "IDS"),
]

# Literal values that appear in the data and drive tags and report keys.
OTHER = "其他"      # "other"
UNKNOWN = "未知"    # "unknown"
