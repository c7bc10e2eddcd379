"""End-to-end CLI tests, from argument parsing to output files."""

import re

import pytest

from playtrail.cli import main
from playtrail.jobs import results_sql
from playtrail.jobs.funnel_report import REPORT_SCHEMA
from playtrail.plans import windows_sql
from playtrail.sources.csv_files import create_export_reader
from playtrail.sources.tables import SnapshotTable
from playtrail.streaming.funnel import FunnelDepths
from playtrail.streaming.hourly import HourlyActivity
from playtrail.streaming.results_sql import FUNNEL_DEPTHS
from tests.support import (
    HOUR,
    T0,
    assert_matches_sql,
    make_log,
    make_player_events,
    recorded_work,
    collect_sorted,
    write_log,
)


def run(command):
    main(command.split())


def read_report(spark, path):
    return create_export_reader(spark, REPORT_SCHEMA).load(str(path))


def test_report_from_parquet(spark, awkward_dir, tmp_path, capsys):
    run(
        f"report --data {awkward_dir} --start 20171118 --output {tmp_path} --name r.csv"
    )
    assert capsys.readouterr().out.strip() == f"{tmp_path}/r.csv"
    report = read_report(spark, tmp_path / "r.csv")
    assert_matches_sql(report, results_sql.FUNNEL_REPORT, awkward_dir)


def test_report_and_extract_from_jdbc_with_custom_column_names(spark, tmp_path):
    log = make_log(
        spark,
        make_player_events(1, [1, 2, 4], start=T0 - HOUR)
        + make_player_events(2, [1], start=T0 + 17 * HOUR),
    )
    url = f"jdbc:derby:{tmp_path}/game"
    renamed_df = log.select("time_ms", "player_uid", "logtype").toDF(
        "time", "uid", "logtype"
    )
    renamed_df.write.jdbc(f"{url};create=true", "GameLog")
    source_args = f"--jdbc-url {url} --table GameLog --time-column time"

    column_args = "--player-column uid --order-column="
    start_args = "--start 20171118 --zone Asia/Shanghai"
    run(f"report {source_args} {column_args} {start_args} --output {tmp_path} --name r")
    assert collect_sorted(
        read_report(spark, tmp_path / "r"), "player_uid", "depth"
    ) == [(1, 3)]

    run(f"extract {source_args} --split-by time --output {tmp_path}/copy")
    assert SnapshotTable(spark, f"{tmp_path}/copy").read().count() == 4

    snapshot_args = f"--data {tmp_path} --table copy --time-column time"
    with recorded_work(spark) as metrics:
        run(
            f"report {snapshot_args} {column_args} --start 20171118 --output {tmp_path} --name r --overwrite"
        )
    assert collect_sorted(
        read_report(spark, tmp_path / "r"), "player_uid", "depth"
    ) == [(2, 1)]
    assert re.search(
        r"PartitionFilters: .*>= 2017-11-18.*<= 2017-11-18", metrics.plans[-1]
    )


@pytest.mark.parametrize("clock", ["millis", "stamp"])
def test_sql_on_jdbc_table_with_custom_column_names_and_types(spark, tmp_path, clock):
    url = f"jdbc:derby:{tmp_path}/game"
    spark.range(-500, 500).selectExpr(
        "id AS uid",
        f"{T0} + id * {HOUR} AS millis",
        "TIMESTAMP_NTZ '2017-11-18' + id * INTERVAL 1 HOUR AS stamp",
        "if(id % 12 = 0, 'join', 'play') AS kind",
    ).write.option("createTableColumnTypes", "kind VARCHAR(9)").jdbc(
        f"{url};create=true", "log"
    )
    aggregates = "count(kind), max(dayid), (SELECT sum(uid) FROM new_user)"
    aggregates += ", (SELECT min(uid) FROM players)"
    (tmp_path / "q.sql").write_text(
        f"SELECT * FROM (SELECT {aggregates} FROM log3) AS t(a, b, c, d)"
    )
    source_args = f"--jdbc-url {url} --table log --connections 4 --new-user-code join"
    column_args = f"--time-column {clock} --player-column uid --code-column kind"
    run(
        f"sql {tmp_path}/q.sql {source_args} {column_args} --start 20171118 --output {tmp_path}"
    )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/q.parquet")) == [
        (73, 4, 12, 0)
    ]
    if clock == "millis":
        partition_ids = spark.table("log3").selectExpr("spark_partition_id() AS task")
        assert max(collect_sorted(partition_ids.groupBy("task").count(), "count")) < (
            25,
        )


def test_replacing_named_export_requires_overwrite_flag(spark, awkward_dir, tmp_path):
    command = (
        f"run funnel_report_export --data {awkward_dir} --output {tmp_path} --name r"
    )
    run(f"{command} --start 20171119")
    with pytest.raises(SystemExit):
        run(f"{command} --start 20171118")
    run(f"{command} --start 20171118 --overwrite")
    assert_matches_sql(
        read_report(spark, tmp_path / "r"), results_sql.FUNNEL_REPORT, awkward_dir
    )


def test_reports_and_streams_read_compacted_log(spark, awkward_dir, tmp_path):
    run(f"run log_compaction --data {awkward_dir} --output {tmp_path}/common_log")
    run(f"report --data {tmp_path} --start 20171118 --output {tmp_path} --name r")
    assert_matches_sql(
        read_report(spark, tmp_path / "r"), results_sql.FUNNEL_REPORT, awkward_dir
    )
    assert_matches_sql(
        FunnelDepths.from_history(spark, str(tmp_path)), FUNNEL_DEPTHS, awkward_dir
    )


def test_lists_and_runs_named_query(spark, awkward_dir, tmp_path, capsys):
    run("list")
    assert "window_counts" in capsys.readouterr().out
    run(f"run window_counts --data {awkward_dir} --start 20171118 --output {tmp_path}")
    result = spark.read.parquet(f"{tmp_path}/window_counts.parquet")
    assert_matches_sql(result, windows_sql.WINDOW_COUNTS, awkward_dir)


def test_sql_files_can_query_tables_views_and_earlier_results(
    spark, awkward_dir, tmp_path
):
    known_players_sql = "SELECT * FROM players JOIN player_profiles USING (player_uid)"
    (tmp_path / "known.sql").write_text(known_players_sql)
    (tmp_path / "top.sql").write_text("SELECT max(player_uid) AS player_uid FROM known")
    files = f"{tmp_path}/known.sql {tmp_path}/top.sql"
    run(f"sql {files} --data {awkward_dir} --start 20171118 --output {tmp_path} --csv")
    result = create_export_reader(spark, "player_uid bigint").load(
        f"{tmp_path}/top.csv"
    )
    assert collect_sorted(result) == [(32,)]


def test_sql_files_can_query_all_jdbc_tables(spark, tmp_path):
    url = f"jdbc:derby:{tmp_path}/game"
    log = make_log(spark, make_player_events(1, [2010]) + make_player_events(2, [2010]))
    log.write.jdbc(f"{url};create=true", "common_log")
    log.where("player_uid = 2").select("player_uid").write.jdbc(url, "testers")
    (tmp_path / "real.sql").write_text(
        "SELECT * FROM new_user EXCEPT SELECT * FROM testers"
    )
    (tmp_path / "options.json").write_text('{"fetchsize": "50"}')
    source_args = (
        f"--jdbc-url {url} --jdbc-options {tmp_path}/options.json --schema APP"
    )
    run(f"sql {tmp_path}/real.sql {source_args} --start 20171118 --output {tmp_path}")
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/real.parquet")) == [(1,)]


def test_loads_dump_files(spark, tmp_path):
    # The second line is intentionally truncated.
    (tmp_path / "gate.tsv").write_text(f"{T0}\t1\t\\N\t2\t3\n{T0}\t1\n")
    run(f"load-dump {tmp_path}/gate.tsv --output {tmp_path}/out")
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/out/events"), "line_id", "event_id"
    ) == [(1, 3)]
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/out/quarantine"), "status"
    ) == [("field_count",)]


def test_stream_processes_available_data_then_stops_and_resumes(spark, tmp_path):
    for player in (1, 2):
        write_log(
            tmp_path / "source" / f"{player}.parquet",
            make_player_events(1, [1]) + make_player_events(player, [2010]),
        )
        run(f"stream hourly --source {tmp_path}/source --output {tmp_path}/live")
    assert collect_sorted(HourlyActivity(spark, f"{tmp_path}/live").read()) == [
        (T0, 4, 2, 2)
    ]


@pytest.mark.parametrize(
    "command, complaint",
    [
        ("report --data x --output y --start 20171332", "no window from '20171332'"),
        (
            "report --data x --output y --start 20171118 --zone PST",
            "not an IANA time zone",
        ),
        ("run new_users --data x", "--start is required"),
        ("run nonsense --data x", "there is no query"),
    ],
)
def test_invalid_arguments_exit_with_error_message(command, complaint, capsys):
    with pytest.raises(SystemExit):
        run(command)
    assert complaint in capsys.readouterr().err
