"""Physical-plan properties the jobs rely on at scale."""

from quarry.plans import answering, catalog, profile


def _plan(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_per_category_top_k_limits_rows_before_the_shuffle(spark, tables_dir, capsys):
    plan = _plan(catalog.top10_rated_per_category(spark, tables_dir), capsys)
    assert "WindowGroupLimit" in plan


def test_scans_read_only_the_columns_they_need(spark, tables_dir, capsys):
    plan = _plan(catalog.listings_per_category(spark, tables_dir), capsys)
    assert "ReadSchema: struct<category:string>" in plan
    plan = _plan(catalog.cleaned_listings(spark, tables_dir), capsys)
    assert "scraped_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_reply_filters_reach_the_scan(spark, tables_dir, capsys):
    plan = _plan(answering.model_intent(spark, tables_dir), capsys)
    assert "PushedFilters" in plan and "EqualTo(stage,intent)" in plan and "EqualTo(attempt,1)" in plan


def test_no_aggregate_gathers_the_values_of_a_column(spark, tables_dir, capsys):
    found = profile.central_tendency(spark, tables_dir)
    plan = _plan(found, capsys)
    assert not any(name in plan for name in ("percentile(", "median(", "mode(", "collect_list("))
    clean = profile.cleaned(spark, tables_dir).toPandas()
    for row in found.collect():
        assert row["median"] == clean[row["column_name"]].median()
        assert row["mode"] == clean[row["column_name"]].mode()[0]


def test_offline_answers_search_once(spark, tables_dir, capsys):
    answers = answering.offline_answers(answering.valid_requests(spark, tables_dir), answering.index(spark, tables_dir))
    assert _plan(answers, capsys).count("FlatMapCoGroupsInArrow (") == 1
