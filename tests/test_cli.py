"""The command-line runner lists the jobs and writes a job's result under the output folder."""

from courtline.__main__ import jobs, main


def test_lists_and_runs_a_job(spark, data_dir, scratch, capsys):
    names = jobs()
    assert {"season_standings", "prior_averages_all_games", "team_elo_ratings"} <= set(names)
    main(["--list"])
    assert "season_standings" in capsys.readouterr().out.split()
    main(["season_standings", f"{data_dir}/sf0.001", scratch])
    written = spark.read.parquet(f"{scratch}/season_standings")
    assert written.count() > 0 and "win_pct" in written.columns
