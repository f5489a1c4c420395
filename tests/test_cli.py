"""The command line drives a whole batch and validation."""

from __future__ import annotations

from tablecheck.__main__ import main
from tablecheck.sources.warehouse import Warehouse


def test_run_and_validate(spark, data_root, tmp_path, capsys):
    folder = f"{data_root}/sf0.001"
    main(["validate", "--tables", folder])
    assert "bad_length" in capsys.readouterr().out
    warehouse = str(tmp_path / "dq")
    main(["run", "--tables", folder, "--warehouse", warehouse, "--app", "app_orders_dq", "--at", "2026-01-01T00:00"])
    wh = Warehouse(spark, warehouse)
    summary = wh.read("dq_result_summary").collect()
    assert {r["dq_check_id"] for r in summary} == {21, 22, 23, 24, 25, 26, 31, 32, 33}
    assert {r["dq_batch_id"] for r in summary} == {1767225600}
    closes = wh.read("dq_log_detl_stg").where("src_tbl = 'BATCH_EXE_STATS' AND dq_run_status = 'COMPLETED'")
    assert closes.count() == 1


def test_load_config_files(spark, data_root, tmp_path, capsys):
    folder = f"{data_root}/sf0.01"
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    lines = spark.read.parquet(f"{folder}/config_lines.parquet").collect()
    files: dict[str, list] = {}
    for r in lines:
        files.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    for name, numbered in files.items():
        (incoming / name).write_bytes(("\n".join(t for _, t in sorted(numbered)) + "\n").encode("utf-8"))
    warehouse = str(tmp_path / "dq")
    main(["load", "--files", str(incoming), "--tables", folder, "--warehouse", warehouse])
    assert "rejected lines: 7" in capsys.readouterr().out
    catalog = spark.read.parquet(f"{warehouse}/dq_chk_master")
    assert catalog.count() == catalog.select("dq_check_id").distinct().count()
    assert {60, 61, 63, 1, 8}.issubset({r[0] for r in catalog.select("dq_check_id").collect()})
