"""DuckDB reference queries for the farm jobs that do not train a model."""

_PREDICTIONS_CTE = """
    judged AS (
        SELECT region, cons_general >= 4 AS target, (cons_general >= 4) = (cons_farm >= 4) AS correct
        FROM farm_survey WHERE cons_general IS NOT NULL AND cons_farm IS NOT NULL)"""


def _nan_to_null_sql(*names: str) -> str:
    return ", ".join(
        f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}" for name in names
    )


def _label_encode_sql(name: str) -> str:
    return f"CASE WHEN {name} IS NULL THEN -1 ELSE dense_rank() OVER (ORDER BY {name} NULLS LAST) - 1 END AS {name}"


def _first_id_sql(name: str) -> str:
    return f"CASE WHEN {name} IS NOT NULL THEN min(id) OVER (PARTITION BY {name}) END AS {name}"


def _standardize_sql(name: str) -> str:
    x = f"(CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END)"
    return f"coalesce(({x} - avg({x}) OVER ()) / nullif(stddev_pop({x}) OVER (), 0), 0) AS {name}"


SURVEY_PREPARE = f"""
    WITH first_ids AS (
        SELECT * REPLACE ({", ".join(map(_first_id_sql, ["region", "farmtype", "educ", "remarks"]))}) FROM farm_survey)
    SELECT row_number() OVER (ORDER BY id) - 1 AS row_index, {_label_encode_sql("region")}, {_label_encode_sql("farmtype")}, {_label_encode_sql("educ")},
           age, {_nan_to_null_sql("farmsize", "workforce")}, cons_general, cons_farm,
           perc_drought, perc_hail, wave, {_label_encode_sql("remarks")}
    FROM first_ids"""

SURVEY_DROP_EMPTY_ROWS = f"""
    WITH forms AS (SELECT * REPLACE ({_nan_to_null_sql("interviewtime", "farmsize", "workforce")}) FROM farm_survey)
    SELECT * FROM (SELECT id, list_count([UNPACK(COLUMNS(* EXCLUDE id)::VARCHAR)])::INTEGER AS answered FROM forms)
    WHERE answered > 0"""

_NUMERIC_ANSWERS = [
    "age",
    "farmsize",
    "workforce",
    "cons_farm",
    "perc_drought",
    "perc_hail",
    "wave",
]

SURVEY_STANDARDIZE_IMPUTE = (
    f"SELECT id, {', '.join(map(_standardize_sql, _NUMERIC_ANSWERS))} FROM farm_survey"
)

SURVEY_STRATIFIED_FOLDS = """
    SELECT id, (cons_general >= 4)::INTEGER AS target,
           CASE WHEN target IS NOT NULL THEN ntile(5) OVER (PARTITION BY target ORDER BY id) - 1 END::INTEGER AS fold
    FROM farm_survey"""

CONFUSION_MATRIX = """
    WITH vocabulary AS (SELECT DISTINCT cons_general AS label FROM farm_survey WHERE cons_general IS NOT NULL)
    SELECT t.label AS target, p.label AS predicted,
           (SELECT count(*) FROM farm_survey WHERE cons_general = t.label AND cons_farm = p.label) AS count
    FROM vocabulary t, vocabulary p"""

CLASSIFIER_METRICS = f"""
    WITH {_PREDICTIONS_CTE}
    SELECT unnest(['accuracy-score', 'specificity', 'sensitivity']) AS name,
           unnest([avg(correct::INTEGER), avg(correct::INTEGER) FILTER (NOT target),
                   avg(correct::INTEGER) FILTER (target)]) AS number_value,
           'PERCENTAGE' AS format
    FROM judged"""

ACCURACY_BY_REGION = f"""
    WITH {_PREDICTIONS_CTE}
    SELECT region, count(*) AS row_count, count(*) FILTER (correct) AS correct_count,
           correct_count / row_count AS accuracy
    FROM judged GROUP BY region"""
