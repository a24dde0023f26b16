"""Folders of text files as line tables."""

from __future__ import annotations

from civicstat.__main__ import main
from civicstat.sinks.snapshots import read_current
from civicstat.sources.text_folders import read_exports


def test_lines_keep_their_place_and_text(spark, tmp_path):
    texts = {  # made up for the test
        "a.csv": "\ufeffCOMPLAINT ID,TYPE\r\n\n  x,\"y\"  \nlast".encode(),
        "b.csv": "one\n\ufefftwo\n".encode(),
        "long.csv": "\ufeff".encode() + b"".join(b"%d,line\n" % i for i in range(5000)),
    }
    for name, data in texts.items():
        (tmp_path / name).write_bytes(data)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")  # so that the long file is read in several blocks
    try:
        rows = read_exports(spark, str(tmp_path)).orderBy("line_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len({r.line_id for r in rows}) == len(rows)
    for name, data in texts.items():
        mine = [r for r in rows if r.export_file == name]
        assert [r.line_no for r in mine] == list(range(1, len(mine) + 1))
        assert [r.line for r in mine] == data.decode().removesuffix("\n").split("\n")


def test_report_and_load_from_text_by_command(spark, tmp_path):
    exports, texts, store = tmp_path / "exports", tmp_path / "texts", str(tmp_path / "store")
    exports.mkdir()
    (exports / "june.csv").write_text("CMP-1,Noise,1 A ST,,,,,,7,06/01/2020,,,,,,\n" * 2)  # made up for the test
    main(["report", "complaints_per_year_bucket", "--text", str(exports), "--out", str(tmp_path / "years")])
    assert [r.value for r in spark.read.text(str(tmp_path / "years")).collect()] == ["(2020,2)"]
    for kind, line in {"year": "(2020,2)", "type": "(Noise,2)"}.items():
        (texts / f"kind={kind}").mkdir(parents=True)
        (texts / f"kind={kind}" / "part-0").write_text(f"{line}\n")
    from civicstat.plans.jobs import reset_metrics

    reset_metrics(spark, store)
    for _ in range(2):  # loading again changes nothing
        main(["load", "--text", str(texts), "--store", store])
        assert {(r.row_key, r.value) for r in read_current(spark, store).collect()} == {("year#2020", "2"), ("type#Noise", "2")}
