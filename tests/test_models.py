from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit

from tallyhouse.crosscheck import with_subqueries
from tallyhouse.models import queries
from tallyhouse.models.clusters import cluster_profiles
from tallyhouse.models.fixed_effects import with_fitted
from tallyhouse.models.industry_guess import predict_industries
from tallyhouse.models.investment import estimate_capex
from tallyhouse.models.outliers import rank_outlier_reports
from tallyhouse.models.profitability import (
    predict_loss_probabilities,
    fit_profit_persistence,
)
from tallyhouse.reports.queries import company_year_fundamentals
from tallyhouse.sources.tables import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_fact,
    make_filing,
    make_df,
    run_sql,
)


def make_annual_reports(spark, financials):
    """Build facts and filings DataFrames from ``{(cik, year): {tag: amount}}``."""
    facts, filings = [], []
    for (cik, year), amounts in financials.items():
        adsh, year_end = f"{cik}-{year}", year * 10_000 + 1231
        filings.append(make_filing(adsh, cik, filed=year_end + 9070))
        facts += (
            make_fact(adsh, amount, tag=tag, ddate=year_end)
            for tag, amount in amounts.items()
        )
    return make_df(spark, "facts", facts), make_df(spark, "filings", filings)


def assert_least_squares(pdf: pd.DataFrame):
    industry_years = pdf.industry + pdf.year.astype(str)
    dummies = np.hstack(
        [pd.get_dummies(pdf.cik), pd.get_dummies(industry_years)]
    ).astype(float)
    expected = dummies @ np.linalg.lstsq(dummies, pdf.log_assets, rcond=None)[0]
    np.testing.assert_allclose(pdf.fitted, expected, atol=1e-8)


@pytest.mark.parametrize("warehouse", ["messy_warehouse", "sample_warehouse"])
def test_fixed_effects_match_dummy_variable_regression(spark, request, warehouse):
    warehouse_dir = request.getfixturevalue(warehouse)
    effects_df = queries.company_year_effects(spark, warehouse_dir)
    expected_sql = """SELECT cik, year, industry, ln(value) AS log_assets
              FROM coded_yearly WHERE tag = 'Assets' AND value > 0"""
    assert_matches_sql(
        effects_df.drop("fitted"), warehouse_dir, with_subqueries(expected_sql)
    )
    assert_least_squares(effects_df.toPandas())


def test_fixed_effects_handle_disconnected_groups_and_singletons(spark):
    rows = [
        *[
            (1, 1, "a", 1.0),
            (1, 2, "a", 2.5),
            (2, 1, "a", 4.0),
            (2, 2, "a", 4.5),
            (2, 3, "b", 7.0),
        ],
        *[
            (3, 1, "c", 9.0),
            (4, 1, "d", 2.0),
            (4, 2, "d", 1.0),
            (5, 1, "d", 3.0),
            (5, 2, "d", 6.0),
        ],
    ]
    df = spark.createDataFrame(
        rows, "cik int, year int, industry string, log_assets double"
    )
    fitted_df = with_fitted(df, "log_assets", "cik", ["industry", "year"])
    assert_least_squares(fitted_df.toPandas())


def test_fixed_effects_job_count_is_bounded_with_many_groups(spark):
    df = spark.range(30_000).selectExpr(
        "id div 10 AS cik",
        "cik % 21 + id % 10 AS year",
        "string(pmod(hash(cik, IF(cik % 3 = 0, id % 2, 0)), 49)) AS industry",
        "hash(id) / 1e9 + year / 10 AS log_assets",
    )
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "effects")
    fitted_pdf = with_fitted(df, "log_assets", "cik", ["industry", "year"]).toPandas()
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("effects")) < 15

    residuals = fitted_pdf.log_assets - fitted_pdf.fitted
    group_means = residuals.groupby([fitted_pdf.industry, fitted_pdf.year]).mean()
    assert len(group_means) > 1000
    assert (
        max(
            group_means.abs().max(),
            residuals.groupby(fitted_pdf.cik).mean().abs().max(),
        )
        < 1e-9
    )


def test_profit_persistence_fit_is_null_for_constant_returns(spark, scheme):
    profits = {(1, 2018): 500, (1, 2019): 1, (2, 2018): 900, (2, 2019): 2, (2, 2021): 3}
    financials = {
        key: {"Assets": 100, "NetIncomeLoss": profit} for key, profit in profits.items()
    }
    assert_rows(
        fit_profit_persistence(*make_annual_reports(spark, financials), scheme),
        [("Healthcare", 2, None, None)],
    )


def test_loss_model_ranks_holdout_years_without_lookahead_bias(spark, sample_warehouse):
    scored_df = queries.predict_next_year_loss(spark, sample_warehouse)
    expected_sql = """SELECT cik, year, (SELECT value < 0 FROM yearly WHERE tag = profit.tag
                                  AND cik = profit.cik AND year = profit.year + 1) AS next_loss
               FROM yearly AS profit JOIN yearly AS assets USING (cik, year)
               WHERE profit.tag = 'NetIncomeLoss' AND assets.tag = 'Assets' AND assets.value > 0
                 AND year >= 2019"""
    assert_matches_sql(
        scored_df.drop("loss_probability"),
        sample_warehouse,
        with_subqueries(expected_sql),
    )

    rows = scored_df.collect()
    assert all(0 <= row.loss_probability <= 1 for row in rows)
    positive_scores, negative_scores = (
        [r.loss_probability for r in rows if r.next_loss is label]
        for label in (True, False)
    )
    assert np.greater.outer(positive_scores, negative_scores).mean() >= 0.75

    warehouse = Warehouse(spark, sample_warehouse)
    point_in_time_df = predict_loss_probabilities(
        warehouse.facts.where("ddate < 20200000"), warehouse.filings, 2019
    )
    expected = [(row.cik, row.loss_probability) for row in rows if row.year == 2019]
    assert_rows(point_in_time_df.select("cik", "loss_probability"), expected)


def test_loss_probability_defaults_to_half_without_training_data(spark):
    reports = make_annual_reports(
        spark, {(1, 2020): {"Assets": 1, "NetIncomeLoss": -1}}
    )
    assert_rows(predict_loss_probabilities(*reports, 2019), [(1, 2020, None, 0.5)])


def test_industry_prediction_beats_majority_baseline_without_label_leakage(
    spark, sample_warehouse
):
    labels_sql = """SELECT cik, first(coalesce(listed_industry, 'Other')
                                 ORDER BY filed DESC, adsh DESC, batch DESC) FILTER (sic NOTNULL)
               FROM coded_filings LEFT JOIN codes USING (sic)
               WHERE cik IN (SELECT cik FROM reported) GROUP BY cik"""
    industry_by_cik = dict(run_sql(sample_warehouse, with_subqueries(labels_sql))[1])
    train_labels = {
        cik: industry
        for cik, industry in industry_by_cik.items()
        if industry and cik % 5
    }
    predictions = queries.predict_missing_industry(spark, sample_warehouse).collect()
    assert sorted(row[:2] for row in predictions) == sorted(
        industry_by_cik.items() - train_labels.items()
    )
    assert {row.predicted_industry for row in predictions} <= set(train_labels.values())

    [(majority_label, _)] = Counter(train_labels.values()).most_common(1)
    holdout_rows = [row for row in predictions if row.known_industry]
    accuracy = np.mean(
        [row.known_industry == row.predicted_industry for row in holdout_rows]
    )
    assert (
        accuracy
        >= np.mean([row.known_industry == majority_label for row in holdout_rows]) + 0.4
    )

    warehouse = Warehouse(spark, sample_warehouse)
    masked_filings = warehouse.filings.withColumn(
        "sic", expr("IF(cik % 5 = 0, NULL, sic)")
    )
    masked_predictions_df = predict_industries(
        warehouse.facts.repartition(5), masked_filings, warehouse.scheme
    )
    assert_rows(
        masked_predictions_df,
        [(row.cik, None, row.predicted_industry) for row in predictions],
    )


def test_industry_prediction_is_null_without_training_data(spark, scheme):
    reports = make_annual_reports(spark, {(1, 2020): {"Assets": 0, "Cash": -1}})
    assert_rows(
        predict_industries(*reports, scheme, lit(True)), [(1, "Healthcare", None)]
    )


def test_capex_estimates_beat_median_ratio_baseline_without_holdout_leakage(
    spark, data_root
):
    warehouse_dir = str(data_root / "sf0.1")
    estimates_df = queries.estimate_missing_capex(spark, warehouse_dir)
    company_years_sql = """SELECT cik, year, assets.industry, capex.value AS reported, assets.value AS assets
               FROM coded_yearly AS assets
               LEFT JOIN (FROM coded_yearly WHERE tag = 'CapitalExpenditures') AS capex
               USING (cik, year) WHERE assets.tag = 'Assets' AND assets.value > 0"""
    assets = {
        row[:4]: float(row[4])
        for row in run_sql(warehouse_dir, with_subqueries(company_years_sql))[1]
    }
    rows = estimates_df.collect()
    assert len(rows) == len(assets) and all(0 <= row.estimate < np.inf for row in rows)

    capex_ratios = [
        (
            row.cik % 5,
            float(row.reported) / assets[row[:4]],
            row.estimate / assets[row[:4]],
        )
        for row in rows
        if row.reported is not None
    ]
    fold, reported, estimated = np.transpose(capex_ratios)
    baseline_errors = np.abs(reported - np.median(reported[fold > 0]))[fold == 0]
    assert np.median(np.abs(reported - estimated)[fold == 0]) <= 0.5 * np.median(
        baseline_errors
    )

    warehouse = Warehouse(spark, warehouse_dir)
    holdout_df = warehouse.filings.where("cik % 5 = 0").withColumn(
        "tag", lit("CapitalExpenditures")
    )
    masked_facts = warehouse.facts.join(
        holdout_df, ["batch", "adsh", "tag"], "left_anti"
    )
    masked_estimates_df = estimate_capex(
        masked_facts, warehouse.filings, warehouse.scheme
    ).drop("reported")
    assert_rows(masked_estimates_df, [(*row[:3], row.estimate) for row in rows])


def test_clusters_are_compact_and_independent_of_row_order(
    spark, sample_warehouse, settings
):
    clusters_pdf = queries.cluster_company_profiles(spark, sample_warehouse).toPandas()
    fundamentals_pdf = company_year_fundamentals(spark, sample_warehouse).toPandas()
    complete_pdf = fundamentals_pdf.dropna(subset=["return_on_assets", "equity_ratio"])
    joined_pdf = complete_pdf.merge(clusters_pdf, on=["cik", "year"], validate="1:1")
    assert len(joined_pdf) == len(complete_pdf) == len(clusters_pdf)
    assert set(joined_pdf.cluster_id) == set(range(8))

    features = joined_pdf[["return_on_assets", "equity_ratio"]].clip(-1, 1)
    features["size"] = np.log(joined_pdf.assets.astype(float))
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(joined_pdf.cluster_id).transform("mean")
    assert (residuals**2).to_numpy().sum() <= 0.4 * (features**2).to_numpy().sum()

    settings({"spark.sql.shuffle.partitions": 3, "spark.sql.adaptive.enabled": False})
    warehouse = Warehouse(spark, sample_warehouse)
    reclustered_df = cluster_profiles(warehouse.facts.repartition(5), warehouse.filings)
    assert_rows(reclustered_df, clusters_pdf.itertuples(index=False))


@pytest.mark.parametrize("n_companies", [1, 7])
def test_identical_points_share_a_cluster(spark, n_companies):
    amounts = {"Assets": 10, "NetIncomeLoss": 1, "StockholdersEquity": 3}
    reports = make_annual_reports(
        spark, {(cik, 2020): amounts for cik in range(n_companies)}
    )
    assert_rows(
        cluster_profiles(*reports), [(cik, 2020, 0) for cik in range(n_companies)]
    )


def test_scale_and_sign_errors_rank_as_top_outliers(spark, scheme):
    rng = np.random.default_rng(4)
    financials = {}
    for cik in range(30):
        size = 10 ** rng.uniform(6, 10)
        for year in range(2015, 2021):
            asset_ratios = {
                "Assets": 1,
                "Revenues": 0.8,
                "NetIncomeLoss": 0.05,
                "StockholdersEquity": 0.4,
            }
            financials[cik, year] = {
                tag: int(size * ratio * rng.uniform(0.9, 1.1))
                for tag, ratio in asset_ratios.items()
            }
    financials[3, 2017]["Revenues"] *= 1000
    financials[8, 2019]["StockholdersEquity"] *= -1
    financials[99, 2020] = {"Assets": 10**8}

    ranked = sorted(
        rank_outlier_reports(*make_annual_reports(spark, financials), scheme).collect()
    )
    assert [row.review_rank for row in ranked] == list(range(1, len(financials) + 1))
    top_outliers = [(row.adsh, row.measure) for row in ranked[:2]]
    assert top_outliers == [("3-2017", "revenue"), ("8-2019", "equity_ratio")]
    assert ranked[1].score > 10 * ranked[2].score
    assert [row.cik for row in ranked if row.history_z is None] == [99]


def test_restated_period_capex_and_date_errors_rank_as_top_outliers(spark, scheme):
    rng = np.random.default_rng(5)
    asset_ratios = {"Assets": 1, "NetIncomeLoss": 0.05, "CapitalExpenditures": 0.03}
    facts, filings = [], [make_filing("bare", 77)]
    for cik in range(30):
        size = 10 ** rng.uniform(6, 10)
        for year in range(2015, 2021):
            adsh = f"{cik}-{year}"
            filings.append(make_filing(adsh, cik, filed=year * 10_000 + 10_301))
            for tag, ratio in asset_ratios.items():
                for period_year in (year - 1, year):
                    scale_errors = {
                        ("3-2017", "Assets", 2016),
                        ("8-2019", "CapitalExpenditures", 2019),
                    }
                    is_misdated = adsh == "12-2018"
                    factor = (
                        1000
                        if is_misdated or (adsh, tag, period_year) in scale_errors
                        else 1
                    )
                    ddate = (period_year + 100 * is_misdated) * 10_000 + 1231
                    amount = int(size * ratio * factor * rng.uniform(0.9, 1.1))
                    facts.append(make_fact(adsh, amount, tag=tag, ddate=ddate))

    tables = make_df(spark, "facts", facts), make_df(spark, "filings", filings)
    ranked = sorted(rank_outlier_reports(*tables, scheme).collect())
    assert {row.adsh for row in ranked[:3]} == {"3-2017", "8-2019", "12-2018"}
    assert ranked[2].score > 5 * ranked[3].score
    assert len(ranked) == len(filings)
    assert (ranked[-1].adsh, ranked[-1].score) == ("bare", 0)
