"""DuckDB SQL equivalents of the evaluation queries."""

from lotlens.sql_fragments import render_each

_LABELS = ("undervalued", "fairly_valued", "overvalued")
_CLASSES = "(VALUES ('undervalued', 1), ('fairly_valued', 2), ('overvalued', 3)) AS classes(label, class_no)"

_PREDICTIONS = f"""(
    SELECT *, ranked[1].name AS predicted, -ranked[1].p AS confidence, ranked[2].name AS runner_up,
           ranked[2].p - ranked[1].p AS margin
    FROM (SELECT DISTINCT *, list_sort([{render_each("struct_pack(p := -p_{0}, name := '{0}')", _LABELS)}]) AS ranked
          FROM holdout_scores WHERE p_undervalued + p_fairly_valued + p_overvalued IS NOT NULL))"""
_CASES = f"(SELECT * FROM {_PREDICTIONS} WHERE actual IN {_LABELS})"

_PER_CLASS_METRICS = f"""(
    SELECT *, 2 * n_correct / nullif(support + n_predicted, 0) AS f1
    FROM (SELECT model_name, fold, label, count(*) FILTER (WHERE actual = label) AS support,
                 count(*) FILTER (WHERE predicted = label) AS n_predicted,
                 count(*) FILTER (WHERE actual = label AND predicted = label) AS n_correct
          FROM {_CASES}, {_CLASSES} GROUP BY model_name, fold, label))"""

CONFUSION_MATRIX = f"""
SELECT model_name, label AS actual, class_no,
       {render_each("count(*) FILTER (WHERE c.actual = label AND predicted = '{0}') AS as_{0}", _LABELS)}
FROM {_CASES} AS c, {_CLASSES} WHERE fold = 0 GROUP BY model_name, label, class_no"""

CLASS_REPORT = f"""
SELECT model_name, label, support, n_predicted, n_correct,
       if(n_predicted = 0, 0, n_correct / n_predicted) AS class_precision,
       if(support = 0, 0, n_correct / support) AS class_recall, coalesce(f1, 0) AS f1
FROM {_PER_CLASS_METRICS} WHERE fold = 0"""

MODEL_COMPARISON = f"""
SELECT *, rank() OVER (ORDER BY f1_macro DESC)::INTEGER AS model_rank, max(f1_macro) OVER () - f1_macro AS gap,
       gap > 0.03 AS consider_dropping
FROM (SELECT model_name, sum(support)::BIGINT AS n_cases, sum(n_correct) / sum(support) AS accuracy,
             avg(f1 ORDER BY f1) AS f1_macro, sum(f1 * support) / sum(support) AS f1_weighted,
             max(support) / sum(support) AS baseline
      FROM {_PER_CLASS_METRICS} WHERE fold = 0 GROUP BY model_name)"""

CV_SUMMARY = f"""
SELECT model_name, count(*)::INTEGER AS n_folds, avg(macro) AS cv_f1_macro, stddev_pop(macro) AS cv_f1_std
FROM (SELECT model_name, fold, avg(f1) AS macro FROM {_PER_CLASS_METRICS} WHERE fold > 0 GROUP BY ALL)
GROUP BY model_name"""

CONFIDENCE_PROFILE = f"""
SELECT model_name, coalesce(predicted, 'all') AS predicted, count(*) AS n_cases, avg(confidence) AS mean_confidence,
       {render_each('100 * avg((confidence < 0.{0}::DOUBLE)::INTEGER) AS pct_below_{0}', range(40, 100, 10))}
FROM {_PREDICTIONS} GROUP BY model_name, ROLLUP (predicted)"""

BORDERLINE_CASES = f"""
SELECT model_name, case_id, actual, predicted, runner_up, confidence, margin
FROM {_PREDICTIONS} WHERE confidence < 0.5"""
