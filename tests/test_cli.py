from hustings import cli


def test_every_job_is_listed_and_runs_from_the_command_line(sf001, scratch, capsys):
    names = cli.jobs()
    assert "daily_avg_sentiment" in names and "ingest_stream_to_store" in names and "line_stream" not in names
    assert cli.main(["daily_party_volume", sf001, "--output", scratch + "/out"]) == 0
    assert cli.main(["list"]) == 0
    assert "mention_pagerank" in capsys.readouterr().out


def test_output_is_parquet(spark, sf001, scratch):
    cli.main(["hashtag_frequency", sf001, "--output", scratch + "/tags"])
    assert spark.read.parquet(scratch + "/tags").columns == ["hashtag", "count"]
