def test_cli_runs_a_job(spark, sf001, capsys):
    from salescope.__main__ import main

    main(["monthly_revenue_forecast", sf001, "--show", "3"])
    assert "forecast_revenue" in capsys.readouterr().out
