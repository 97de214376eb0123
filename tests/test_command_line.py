import tempfile

from shoplake.__main__ import available_jobs, main


def test_job_command_writes_the_result(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-") + "/funnel"
    main(["job", "order_status_funnel", "--source", sf0001, "--output", out])
    assert spark.read.parquet(out).count() > 0


def test_refresh_command_resumes_a_run(spark, sf0001, capsys):
    root = tempfile.mkdtemp(prefix="cli-wh-")
    args = ["refresh", "--source", sf0001, "--warehouse", root, "--format", "parquet", "--run-id", "r1",
            "--prefix", "cli_refresh_"]
    main(args)
    main(args)
    orders = spark.table("cli_refresh_bronze_dev.orders").count()
    assert orders == spark.read.parquet(f"{sf0001}/shop_orders.parquet").count()
    assert "r1" in capsys.readouterr().out


def test_every_registered_style_job_is_listed():
    jobs = available_jobs()
    assert {"refresh_all_layers", "customer_rfm_scores", "ingest_orders", "null_profile"} <= set(jobs)


def test_layers_one_by_one_match_a_refresh(spark, sf0001):
    from shoplake.plans import summaries
    from tests.compare import normalize, spark_rows

    root = tempfile.mkdtemp(prefix="cli-layers-")
    common = ["--warehouse", root, "--env", "prd", "--prefix", "cli_layers_"]
    main(["layer", "bronze", "--source", sf0001, "--format", "parquet"] + common)
    main(["layer", "silver"] + common)
    main(["layer", "gold"] + common)
    main(["layer", "export"] + common)
    got = spark.table("cli_layers_gold_prd.product_summary")
    assert normalize(spark_rows(got)) == normalize(spark_rows(summaries.product_summary_of(spark, sf0001)))
    exported = spark.read.option("header", "true").csv(f"{root}/exports/gold_product_summary_export.csv")
    assert exported.count() == got.count()


def test_bronze_layer_loads_only_the_named_tables(spark, sf0001, capsys):
    root = tempfile.mkdtemp(prefix="cli-subset-")
    main(["layer", "bronze", "--source", sf0001, "--warehouse", root, "--format", "parquet",
          "--tables", "sellers,payments", "--prefix", "cli_subset_"])
    out = capsys.readouterr().out
    assert "sellers:" in out and "payments:" in out and "full load" in out
    assert spark.catalog.tableExists("cli_subset_bronze_dev.sellers")
    assert not spark.catalog.tableExists("cli_subset_bronze_dev.orders")
