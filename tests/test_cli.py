"""The command line drives the same export jobs."""

from ringload import cli


def test_bulk_export_rerun_and_show(spark, sf001, scratch):
    args = ["export-bulk", "--input", f"{sf001}/user_recs.parquet", "--target", scratch,
            "--keys", "user_id,config_id", "--order-by", "write_ts,generated_at,batch_row",
            "--ttl", "604800", "--write-time", "write_ts"]
    first = cli.run(spark, cli.build_parser().parse_args(args))
    again = cli.run(spark, cli.build_parser().parse_args(args))
    assert not first["skipped"] and first["rows"] > 0 and again["skipped"]
    shown = cli.run(spark, cli.build_parser().parse_args(["show", "--target", scratch, "--as-of", "1775001600"]))
    assert shown["create_statement"].startswith("CREATE TABLE if not exists ks.t (user_id bigint")
    assert shown["live_rows"] > 0
