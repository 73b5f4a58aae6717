"""The command-line runner prints a first page and writes results."""

import os


def test_cli_show_and_out(spark, data_root, scratch, capsys):
    from adsight.__main__ import JOBS, main
    assert {"network_kpi_report", "person_profile_store", "tag_keywords", "stream_log_ingest"} <= set(JOBS)
    out = os.path.join(scratch, "report")
    main(["network_kpi_report", os.path.join(data_root, "sf0.001"), "--show", "--out", out])
    assert "networkmannername" in capsys.readouterr().out
    assert spark.read.parquet(out).count() > 0
    main(["device_profile_daily_export", os.path.join(data_root, "sf0.001"), "--set", "day=20260301",
          "--set", f"store_root={os.path.join(scratch, 'daily')}"])
    assert os.path.isdir(os.path.join(scratch, "daily", "day=20260301"))


def test_cli_turns_log_files_into_events(spark, scratch):
    from adsight.__main__ import main
    os.makedirs(os.path.join(scratch, "logs"))
    for name in ("a.txt", "b.txt"):
        with open(os.path.join(scratch, "logs", name), "w") as file:
            file.write("session" + "," * 84 + "\n" + "short,line\n")
    main(["log_files_ingest", os.path.join(scratch, "logs"), "--out", os.path.join(scratch, "events")])
    events = spark.read.parquet(os.path.join(scratch, "events"))
    assert events.count() == 2 and len(events.columns) == 85


def test_cli_reads_side_files(spark, scratch):
    """Dictionary and stop-word files become the tables that the other jobs read."""
    from adsight.__main__ import main
    from adsight.plans import reports
    for folder, text in (("apps", "0\tFirst\t2\t3\ta1\n0\tSecond\t2\t3\ta1\r\n\nshort\tline"), ("words", "the\n the\nthe\n\n")):
        os.makedirs(os.path.join(scratch, folder))
        with open(os.path.join(scratch, folder, "one.txt"), "w", newline="") as file:
            file.write(text)
    main(["app_dict_files_ingest", f"{scratch}/apps", "--out", f"{scratch}/app_dict_lines.parquet"])
    main(["stop_word_files_ingest", f"{scratch}/words", "--out", f"{scratch}/stop_words.parquet"])
    assert [tuple(r) for r in reports.app_dict_load(spark, scratch).collect()] == [("a1", "Second")]
    assert sorted(r.word for r in reports.stopwords_load(spark, scratch).collect()) == ["", " the", "the"]
