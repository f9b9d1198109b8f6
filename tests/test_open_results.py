"""Tests for sketch-based, randomized and model-training queries on the sample tables.

Each result is checked for row coverage, an error bound, or a minimum holdout accuracy.
"""

import pytest

from larkwood.cli import get_query_registry
from larkwood.plans.cells import LISTED_CELLS_SQL
from larkwood.plans.shared import (
    ARTIST_NAMES_SQL,
    CORRECTED_PAIRS_SQL,
    PAIRS_SQL,
    SUBMITTED_PAIRS_SQL,
)
from larkwood.sources.tables import MEASURES
from tests.claims import top_five_checks, same_rows_sql
from tests.comparing import (
    assert_sql_checks,
    assert_rows_equal,
    to_sorted_rows,
    run_queries,
    run_sql,
)
from tests.test_sql_agreement import QUERIES_WITH_SQL

PAIRS = f"({PAIRS_SQL})"
CORRECTED = f"({CORRECTED_PAIRS_SQL})"
SUBMITTED = f"({SUBMITTED_PAIRS_SQL})"
ARTIST_LISTENERS = (
    f"(SELECT artist_id, count(*) AS listeners FROM {PAIRS} GROUP BY ALL)"
)
HAS_USER = f"user_id IN (SELECT user_id FROM {PAIRS})"
HAS_ARTIST = f"artist_id IN (SELECT artist_id FROM {PAIRS})"
POSITIVES = f"(FROM {SUBMITTED} WHERE {HAS_USER} AND {HAS_ARTIST})"
ALL_USER_ROWS = (
    "FROM (FROM plays UNION ALL BY NAME FROM submissions) WHERE user_id NOTNULL"
)
TRAINABLE = (
    f"(FROM ({LISTED_CELLS_SQL}) WHERE is_complete AND cover_type BETWEEN 1 AND 7)"
)
TEST_CELL_COUNT = f"(SELECT count(*) FROM {TRAINABLE} WHERE cell_id % 10 = 0)"


def left_join_result_sql(pairs_sql: str) -> str:
    return f"result LEFT JOIN {pairs_sql} USING (user_id, artist_id)"


def prediction_checks(min_train_accuracy: float, min_test_accuracy: float) -> list[str]:
    return [
        same_rows_sql(
            "SELECT cell_id, is_test, cover_type FROM result",
            f"SELECT cell_id, cell_id % 10 = 0, cover_type FROM {TRAINABLE}",
        ),
        f"""
        SELECT bool_and(len(probabilities) = 7 AND abs(list_sum(probabilities) - 1) < 1e-9),
               bool_and(probabilities[prediction] = list_max(probabilities)),
               avg((prediction = cover_type)::INTEGER) FILTER (NOT is_test) > {min_train_accuracy},
               avg((prediction = cover_type)::INTEGER) FILTER (is_test) > {min_test_accuracy}
        FROM result
        """,
    ]


SAMPLE_AND_SKETCH_CHECKS = {
    "split_plays": [
        same_rows_sql("SELECT user_id, artist_id, play_count FROM result", PAIRS_SQL),
        "SELECT abs(count_if(side = 'test') - count(*) / 10) < 1.5 * sqrt(count(*)) FROM result",
        *(
            f"""SELECT abs(count_if(side = 'test') - count(*) / 10) < 1.5 * sqrt(count(*))
                FROM result WHERE {key} = (SELECT mode({key}) FROM result)"""
            for key in ("user_id", "artist_id")
        ),
    ],
    "sample_negatives": [
        f"SELECT count(play_count) = 0, bool_and({HAS_ARTIST}) FROM {left_join_result_sql(PAIRS)}",
        f"""
        SELECT bool_and(draws = owned
                        OR (draws < owned AND 5 * owned > (SELECT count(*) FROM {ARTIST_LISTENERS})))
        FROM (SELECT user_id, count(*) AS owned FROM {PAIRS} GROUP BY ALL) p,
             (SELECT count(*) AS draws FROM result WHERE user_id = p.user_id)
        """,
    ],
    "sampled_mean_auc": [
        f"""
        SELECT users = judged, abs(mean_auc - truth) < 2 / sqrt(users)
        FROM result, (SELECT count(*) AS judged, avg(auc) AS truth
                      FROM ({QUERIES_WITH_SQL["popularity_user_auc"][1]}))
        WHERE scorer = 'listeners'
        """,
        *(
            f"""
            WITH scores AS (
                SELECT user_id, songs NOTNULL AS is_positive, {score} AS score
                FROM (SELECT DISTINCT user_id FROM {SUBMITTED} WHERE {HAS_ARTIST})
                CROSS JOIN (SELECT artist_id, sum(play_count) AS total FROM {PAIRS} GROUP BY ALL)
                LEFT JOIN {SUBMITTED} USING (user_id, artist_id)
                LEFT JOIN {PAIRS} USING (user_id, artist_id)),
            levels AS (
                SELECT user_id, count_if(is_positive) AS own, count(*) - own AS other,
                       sum(other) OVER (PARTITION BY user_id ORDER BY score) - other AS below
                FROM scores GROUP BY user_id, score)
            SELECT abs(avg(auc) - any_value(mean_auc)) < 2 / sqrt(count(*))
            FROM (SELECT sum(own * below) / sum(own) / sum(other) AS auc
                  FROM levels GROUP BY user_id), result
            WHERE scorer = '{scorer}'
            """
            for scorer, score in (
                ("total_plays", "total"),
                ("own_plays", "ifnull(play_count, 0)"),
            )
        ),
        "SELECT count(*) = 3, count(DISTINCT users) = 1, count(DISTINCT mean_auc) = 3 FROM result",
    ],
    "artist_listeners_approx": [
        f"""
        SELECT bool_and(coalesce(abs({name}_listeners - n) <= greatest(2, 0.05 * n), false))
        FROM (SELECT {name}_listeners, count(DISTINCT user_id) AS n
              FROM result FULL JOIN (FROM {table} WHERE user_id NOTNULL AND artist_id NOTNULL)
              USING (artist_id) GROUP BY artist_id, {name}_listeners)
        """
        for name, table in (
            ("play", "plays"),
            ("submission", "submissions"),
            ("all", "(FROM plays UNION ALL BY NAME FROM submissions)"),
        )
    ],
    "play_count_quantiles_approx": [f"""
        SELECT bool_and(n = play_rows), max(below) <= {quantile} + 0.005,
               min(through) >= {quantile} - 0.005
        FROM (SELECT play_rows, count(*) AS n, avg((play_count < {name})::INTEGER) AS below,
                     avg((play_count <= {name})::INTEGER) AS through
              FROM plays JOIN result USING (artist_id) WHERE play_count > 0
              GROUP BY artist_id, play_rows)
        """ for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))],
    "cover_quantiles_approx": [
        f"""
        SELECT count(*) = 630, max(below - decile / 10) <= 0.005,
               min(through - decile / 10) >= -0.005
        FROM (SELECT decile, avg((seen < value)::INTEGER) AS below,
                     avg((seen <= value)::INTEGER) AS through
              FROM (UNPIVOT cover_cells ON {", ".join(MEASURES)} INTO NAME measure VALUE seen)
              JOIN result USING (cover_type, measure) GROUP BY cover_type, measure, decile)
        """
    ],
}

RECOMMENDER_CHECKS = {
    "als_factors": [
        same_rows_sql(
            "SELECT kind, id, len(features) FROM result",
            f"""SELECT 'user', user_id, 40 FROM {PAIRS} UNION
                SELECT 'artist', artist_id, 40 FROM {PAIRS}""",
        ),
        f"""
        WITH scores AS (
            SELECT u.id AS user_id, a.id AS artist_id, list_dot_product(u.features, a.features) AS s
            FROM result u, result a WHERE u.kind = 'user' AND a.kind = 'artist'),
        ranked AS (
            SELECT user_id, play_count ISNULL AS is_new,
                   count_if(is_new) OVER (own ORDER BY s) / count_if(is_new) OVER own AS beaten
            FROM scores LEFT JOIN {PAIRS} USING (user_id, artist_id)
            WINDOW own AS (PARTITION BY user_id))
        SELECT avg(auc) > 0.93
        FROM (SELECT avg(beaten) AS auc FROM ranked WHERE NOT is_new GROUP BY user_id)
        """,
    ],
    "als_score_pairs": [
        same_rows_sql(
            "SELECT user_id, artist_id, known, played FROM result",
            f"""SELECT user_id, artist_id, {HAS_USER} AND {HAS_ARTIST}, play_count NOTNULL
                FROM {SUBMITTED} LEFT JOIN {PAIRS} USING (user_id, artist_id)""",
        ),
        """SELECT bool_and(known = coalesce(isfinite(score), false)),
                  avg(score) FILTER (played) > greatest(0.8, avg(score) FILTER (NOT played))
           FROM result""",
    ],
    "recommend_for_target_users": [
        *top_five_checks("user_id", "artist_id", f"FROM target_users WHERE {HAS_USER}"),
        f"""SELECT count(play_count) >= 0.1 * count(*), count(DISTINCT artist_id) > 20,
                   bool_and(result.name IS NOT DISTINCT FROM n.name)
            FROM {left_join_result_sql(CORRECTED)} LEFT JOIN ({ARTIST_NAMES_SQL}) n USING (artist_id)""",
    ],
    "recommend_for_all_users": [
        *top_five_checks("user_id", "artist_id", PAIRS_SQL),
        f"""SELECT count(play_count) >= 0.15 * count(*), count(DISTINCT artist_id) > 100
            FROM {left_join_result_sql(CORRECTED)}""",
    ],
    "recommend_unplayed_artists": [
        *top_five_checks("user_id", "artist_id", PAIRS_SQL),
        f"""SELECT count(play_count) = 0, count(DISTINCT artist_id) > 100,
                   avg(listeners) >= 2 * (SELECT avg(listeners) FROM {ARTIST_LISTENERS})
            FROM {left_join_result_sql(PAIRS)} JOIN {ARTIST_LISTENERS} USING (artist_id)""",
    ],
    "recommend_users_for_artists": [
        *top_five_checks("artist_id", "user_id", PAIRS_SQL),
        f"""SELECT count(play_count) / count(*) >= 10 * (
                SELECT count(*) / count(DISTINCT user_id) / count(DISTINCT artist_id) FROM {PAIRS})
            FROM {left_join_result_sql(PAIRS)}""",
    ],
    "recommend_with_fallback": [
        *top_five_checks("user_id", "artist_id", ALL_USER_ROWS, score="-rank"),
        f"""SELECT count(play_count) + count(songs) = 0, bool_and(source = CASE
                WHEN {HAS_USER} THEN 'model'
                WHEN user_id IN (SELECT user_id FROM {SUBMITTED} WHERE {HAS_ARTIST}) THEN 'fold_in'
                ELSE 'popularity' END)
            FROM {left_join_result_sql(PAIRS)} LEFT JOIN {SUBMITTED} USING (user_id, artist_id)""",
    ],
    "als_similar_artists": [
        *top_five_checks("artist_id", "other_artist_id", PAIRS_SQL, score="similarity"),
        f"""
        WITH met AS (SELECT DISTINCT a.artist_id, b.artist_id AS other_artist_id
                     FROM {PAIRS} a JOIN {PAIRS} b USING (user_id))
        SELECT (SELECT count(*) FROM result NATURAL JOIN met) / (SELECT count(*) FROM result)
               >= 1.5 * count(*) / count(DISTINCT artist_id) ** 2
        FROM met
        """,
    ],
    "als_fold_in_users": [
        same_rows_sql(
            "SELECT kind, id, len(features) FROM result",
            f"""SELECT 'artist', artist_id, 40 FROM {PAIRS} UNION
                SELECT 'new_user', user_id, 40 FROM {SUBMITTED}
                WHERE {HAS_ARTIST} AND NOT {HAS_USER}""",
        )
    ],
    "refresh_recommendations": [
        *top_five_checks(
            "user_id", "artist_id", f"FROM {PAIRS} UNION ALL BY NAME FROM {SUBMITTED}"
        ),
        f"""SELECT bool_and(model_version = if(user_id IN (SELECT user_id FROM {SUBMITTED}), 2, 1)),
                   count(play_count) >= 0.15 * count(*)
            FROM {left_join_result_sql(PAIRS)}""",
    ],
    "als_user_auc": [
        same_rows_sql(
            "SELECT user_id, positives, comparisons FROM result",
            f"SELECT user_id, count(*), count(*) * count(*) FROM {POSITIVES} GROUP BY ALL",
        ),
        "SELECT avg(auc) > 0.9, bool_and(auc = correct / comparisons) FROM result",
    ],
    "als_roc_curve": [
        f"""SELECT count(*) = 101, max(true_rate - false_rate) > 0.65,
                   bool_and(positives = (SELECT count(*) FROM {POSITIVES}))
            FROM result"""
    ],
    "als_precision_recall": [
        f"""SELECT count(*) = 5, min(mean_precision) > 2 / (SELECT count(*) FROM {ARTIST_LISTENERS}),
                   list(hits ORDER BY cutoff) = list(hits ORDER BY hits)
            FROM result"""
    ],
    "artist_taste_clusters": [
        same_rows_sql("SELECT artist_id, listeners FROM result", ARTIST_LISTENERS),
        """SELECT list(cluster ORDER BY smallest) = range(20)
           FROM (SELECT cluster, min(artist_id) AS smallest FROM result GROUP BY ALL)""",
        """
        WITH means AS (
            SELECT cluster, n, avg(features[n]) AS x FROM result, range(1, 41) t(n) GROUP BY ALL),
        centres AS (SELECT cluster AS other, list(x ORDER BY n) AS centre FROM means GROUP BY ALL),
        gaps AS (SELECT *, list_distance(features::DOUBLE[], centre) AS gap FROM result, centres)
        SELECT max(abs(gap - distance)) FILTER (cluster = other) < 1e-6,
               max(abs(list_dot_product(features, features) - 1)) < 1e-5,
               count(DISTINCT artist_id) FILTER (gap < distance - 1e-6)
                   <= 0.05 * count(DISTINCT artist_id)
        FROM gaps
        """,
        f"""
        WITH counts AS (
            SELECT user_id, cluster, count(*) AS n
            FROM {PAIRS} JOIN result USING (artist_id) GROUP BY ALL),
        sizes AS (SELECT sum(n) AS n FROM counts GROUP BY cluster)
        SELECT avg(alike) >= 2.5 * (SELECT sum(n * n) / sum(n) ** 2 FROM sizes)
        FROM (SELECT sum(n * (n - 1)) / sum(n) / (sum(n) - 1) AS alike
              FROM counts GROUP BY user_id HAVING sum(n) > 1)
        """,
    ],
    "als_cross_validate": [
        f"""SELECT count(*) = 5, sum(test_pairs) = (SELECT count(*) FROM {PAIRS}),
                   min(mean_auc) > 0.88, bool_and(test_pairs / total_pairs BETWEEN 0.19 AND 0.21)
            FROM result"""
    ],
    "als_train_to_convergence": [
        """SELECT bool_and(is_last = coalesce(loss > 0.99 * earlier, false)),
                  bool_and(loss <= earlier)
           FROM (SELECT *, lag(loss) OVER (ORDER BY iteration) AS earlier FROM result)"""
    ],
}

CLASSIFIER_CHECKS = {
    "tree_predict": [
        *prediction_checks(0.7, 0.7),
        "SELECT count(DISTINCT probabilities) <= 32 FROM result",
    ],
    "forest_predict": prediction_checks(0.88, 0.77),
    "tree_class_metrics": [
        f"SELECT count(*) = 7, sum(actual_cells) = {TEST_CELL_COUNT}, min(accuracy) > 0.75 FROM result",
        same_rows_sql(
            "SELECT cover_type, actual_cells FROM result",
            f"SELECT cover_type, count_if(cell_id % 10 = 0) FROM {TRAINABLE} GROUP BY ALL",
        ),
        """SELECT sum(predicted_cells) = sum(actual_cells),
                  max(abs(class_precision * predicted_cells - hits)) < 1e-9,
                  max(abs(class_recall * actual_cells - hits)) < 1e-9,
                  max(abs(f1 * (actual_cells + predicted_cells) - 2 * hits)) < 1e-9,
                  abs(max(accuracy) * sum(actual_cells) - sum(hits)) < 1e-9
           FROM result""",
    ],
    "categorical_tree_rules": [
        f"""SELECT sum(cells) FILTER (feature ISNULL)
                       = (SELECT count(*) FROM {TRAINABLE} WHERE soil >= 0),
                   count(left_categories) > 0,
                   count(feature) = count(threshold) + count(left_categories),
                   bool_and((left_categories NOTNULL) = (feature IN ('soil', 'wilderness')))
            FROM result"""
    ],
    "cover_variable_subsets": [
        f"""SELECT list(place ORDER BY validation_accuracy DESC, place) = range(1, 14),
                   sum(54 - feature_count) = 54, bool_and(test_cells = {TEST_CELL_COUNT}),
                   arg_max(left_out, place) = 'elevation', count(test_accuracy) = 1,
                   bool_and(least(validation_accuracy, test_accuracy) > 0.75) FILTER (place = 1)
            FROM result"""
    ],
    "tree_rules": [
        f"""SELECT sum(cells) = (SELECT count(*) FROM {TRAINABLE}), count(*) BETWEEN 7 AND 32
            FROM result WHERE feature ISNULL"""
    ],
    "feature_importance": [
        """SELECT count(*) = 108, abs(sum(importance) - 2) < 1e-9,
                  bool_and((place = 1) = (feature = 'elevation'))
           FROM result"""
    ],
    "forest_predict_unlabelled": [
        same_rows_sql(
            "SELECT cell_id, scored FROM result",
            f"SELECT cell_id, is_complete FROM ({LISTED_CELLS_SQL}) WHERE cover_type ISNULL",
        ),
        "SELECT bool_and(scored = coalesce(confidence BETWEEN 1 / 7 AND 1, false)) FROM result",
        f"""SELECT bool_and(abs((SELECT avg((prediction = n)::INTEGER) FROM result)
                                - (SELECT avg((cover_type = n)::INTEGER) FROM {TRAINABLE})) < 0.15)
            FROM range(1, 8) AS every(n)""",
    ],
    "elevation_regression": [
        same_rows_sql(
            "SELECT cell_id, elevation FROM result",
            f"SELECT cell_id, elevation FROM ({LISTED_CELLS_SQL}) WHERE is_complete",
        ),
        """SELECT count(DISTINCT tree_estimate) <= 32,
                  sqrt(avg((tree_estimate - elevation) ** 2)) < 0.75 * stddev(elevation),
                  sqrt(avg((forest_estimate - elevation) ** 2)) < 0.75 * stddev(elevation)
           FROM result WHERE is_test""",
    ],
    "tree_tuning_leaderboard": [
        """SELECT count(DISTINCT (impurity, max_depth, max_bins, min_gain)) = 16,
                  count(DISTINCT validation_accuracy) > 1, count(test_accuracy) = 1,
                  arg_min(validation_accuracy, place) = max(validation_accuracy),
                  bool_and(least(validation_accuracy, test_accuracy) > 0.75) FILTER (place = 1)
           FROM result"""
    ],
    "tree_cross_validate": [
        same_rows_sql(
            "SELECT fold, test_cells FROM result",
            f"SELECT cell_id % 5, count(*) FROM {TRAINABLE} GROUP BY ALL",
        ),
        "SELECT bool_and(accuracy BETWEEN 0.75 AND 0.97) FROM result",
    ],
    "tree_area_holdout": [
        same_rows_sql(
            "SELECT area, test_cells FROM result",
            f"SELECT wilderness, count(*) FROM {TRAINABLE} WHERE wilderness >= 0 GROUP BY ALL",
        ),
        "SELECT sum(correct) > 0.6 * sum(test_cells) FROM result",
    ],
    "tree_depth_curve": [
        f"""SELECT min(test_accuracy) > 0.7, bool_and(leaves <= 2 ** max_depth),
                   bool_and(test_cells = {TEST_CELL_COUNT}),
                   arg_max(train_accuracy, max_depth) > greatest(0.9, max(test_accuracy))
            FROM result"""
    ],
    "cover_model_comparison": [
        f"""SELECT count(*) = 4, min(test_accuracy) > 0.7, bool_and(test_cells = {TEST_CELL_COUNT}),
                   arg_min(test_accuracy, place) = max(test_accuracy)
            FROM result"""
    ],
}

RESULT_CHECKS = SAMPLE_AND_SKETCH_CHECKS | RECOMMENDER_CHECKS | CLASSIFIER_CHECKS


@pytest.fixture(scope="module")
def results(spark, sample_data):
    queries = {
        name: query
        for name, query in get_query_registry().items()
        if name in RESULT_CHECKS
    }
    return run_queries(spark, queries, sample_data / "sf0.01")


def test_every_query_has_reference_sql_checks_or_dedicated_test():
    assert sorted([*QUERIES_WITH_SQL, *RESULT_CHECKS, "suggest_aliases"]) == sorted(
        get_query_registry()
    )


@pytest.mark.parametrize("name", RESULT_CHECKS)
def test_result_passes_sql_checks(results, sample_data, name):
    assert_sql_checks(
        results[name].result(), RESULT_CHECKS[name], sample_data / "sf0.01"
    )


def test_precision_and_recall_match_unplayed_recommendations(results, sample_data):
    """Both queries fit the same seeded model, so the metrics must match the recommendations."""
    expected_sql = f"""
        WITH found AS (FROM {SUBMITTED} ANTI JOIN {PAIRS} USING (user_id, artist_id)),
        per_user AS (
            SELECT cutoff, count(*) FILTER (rank <= cutoff) AS n, count(*) AS wanted
            FROM found LEFT JOIN lists USING (user_id, artist_id), range(1, 6) t(cutoff)
            GROUP BY cutoff, user_id)
        SELECT cutoff, count(*), sum(n)::BIGINT, avg(n / cutoff), avg(n / wanted)
        FROM per_user GROUP BY cutoff
    """
    recommendations = results["recommend_unplayed_artists"].result()
    columns = ["cutoff", "users", "hits", "mean_precision", "mean_recall"]
    actual = results["als_precision_recall"].result().select(columns)
    assert_rows_equal(
        actual,
        to_sorted_rows(
            run_sql(expected_sql, sample_data / "sf0.01", lists=recommendations)
        ),
    )
