"""Natural-language question answering over the wide table, using the same measures as the reports."""

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.flights.filters import Filter, InFilter
from varve.flights.measures import compute_delay_metrics
from varve.flights.propagation import regress_evening_delay_by
from varve.flights.readings import (
    COUNTS,
    GAP,
    INHERITED,
    NotUnderstood,
    Reading,
    interpret,
)
from varve.flights.vocabulary import (
    ACCENTED,
    UNACCENTED,
    Term,
    possible_names,
    extract_icao_codes,
)
from varve.functions.text import all_of, any_of
from varve.operators.frames import literal_frame
from varve.scratch import checkpoint

log = logging.getLogger(__name__)

# A segment is a (grouping columns, filters) pair. The `cut` column holds its index.
Segment = tuple[tuple[str, ...], tuple[Filter, ...]]
_ALL_LEGS_SEGMENT: Segment = ((), ())

# Columns an entity name can match, in priority order. Each place column has an origin and a destination variant.
_CARRIER_COLUMNS = ("icao_empresa", "nome_companhia")
_PLACE_COLUMNS = ("icao", "nome_aeroporto", "municipio", "uf")

_TABLE_KEY = ["question_no", "table_no"]
_INTERPRETATION_COLUMNS = ["grouping", "measure", "filters", "min_flights"]
_RANKING_COLUMNS = ["posicao", "label", "voos", "value"]
_REQUEST_SCHEMA = """question_no int, table_no int, cut int, grouping string, measure string, filters string,
    min_flights bigint, ascending boolean, length bigint"""


def answer_questions(wide: DataFrame, questions: Sequence[str]) -> DataFrame:
    """Answer a batch of questions, returning one row per question, table and ranked `label` with its interpretation.

    All questions share one scan of the wide table. Entity resolution and inherited delay each add a scan if needed.
    A question that is not `understood` returns one row listing the `unclear` words. An ungrouped table also returns
    one row, even if no leg matches its filters, in which case counts are 0. Both have a null label. A ranking in
    which no group meets the volume threshold returns one row with a null position.
    """
    spark = wide.sparkSession
    entities = _resolve_entities(wide, set().union(*map(possible_names, questions)))
    readings, question_rows = {}, []
    for question_no, question in enumerate(questions, 1):
        try:
            question_readings = interpret(
                question, extract_icao_codes(question) | entities
            )
            readings |= {
                (question_no, table_no): reading
                for table_no, reading in enumerate(question_readings, 1)
            }
            question_rows.append((question_no, question, True, None))
        except NotUnderstood as exc:
            log.warning(
                "Question %d is refused, since this cannot be applied: %s.",
                question_no,
                exc,
            )
            question_rows.append((question_no, question, False, str(exc)))

    populations = (((), reading.population) for reading in readings.values())
    segments = list(
        dict.fromkeys(
            [_ALL_LEGS_SEGMENT, *populations, *map(_get_segment, readings.values())]
        )
    )
    measures = sorted(
        {
            "voos",
            "voos_domesticos",
            "voos_internacionais",
            *(r.measure for r in readings.values()),
        }
    )
    metrics = checkpoint(_aggregate_segments(wide, segments, measures))
    is_ungrouped = F.col("cut").isin(
        [segment_id for segment_id, (columns, _) in enumerate(segments) if not columns]
    )
    leg_counts = {
        segments[row.cut]: row.voos for row in metrics.filter(is_ungrouped).collect()
    }

    def build_request(reading: Reading) -> tuple:
        total_legs = leg_counts.get(((), reading.population), 0)
        min_flights = (
            reading.floor
            if isinstance(reading.floor, int)
            else reading.floor.minimum(total_legs)
        )
        interpretation = (
            reading.grouping,
            reading.measure,
            ", ".join(map(str, reading.filters)),
            min_flights,
        )
        return (
            segments.index(_get_segment(reading)),
            *interpretation,
            reading.ascending,
            reading.length,
        )

    requests = literal_frame(
        spark,
        [(*key, *build_request(reading)) for key, reading in readings.items()],
        _REQUEST_SCHEMA,
    )
    is_total = F.col("grouping") == "all"
    return (
        literal_frame(
            spark,
            question_rows,
            "question_no int, question string, understood boolean, unclear string",
        )
        .join(requests, "question_no", "left")
        .join(_rank_groups(metrics, requests, measures), _TABLE_KEY, "left")
        .withColumns(
            {
                "posicao": F.when(is_total | ~F.col("understood"), 1).otherwise(
                    F.col("posicao")
                ),
                "voos": F.coalesce("voos", F.when(is_total, 0)),
                "value": F.coalesce(
                    "value", F.when(is_total & F.col("measure").isin(COUNTS), 0.0)
                ),
            }
        )
        .select(
            "question_no",
            "question",
            "understood",
            "unclear",
            "table_no",
            *_INTERPRETATION_COLUMNS,
            *_RANKING_COLUMNS,
        )
    )


def select_first_tables(answers: DataFrame) -> DataFrame:
    """Keep each question's first table from `answer_questions`, listing the omitted tables in `left_out`."""
    is_omitted = F.coalesce(F.col("table_no") > 1, F.lit(False))
    description = F.concat_ws(
        " ", "measure", F.lit("by"), "grouping", F.nullif("filters", F.lit(""))
    )
    omitted = F.sort_array(
        F.collect_set(F.when(is_omitted, description)).over(
            Window.partitionBy("question_no")
        )
    )
    return answers.withColumn(
        "left_out", F.nullif(F.array_join(omitted, "; "), F.lit(""))
    ).filter(~is_omitted)


def _resolve_entities(wide: DataFrame, phrases: Collection[str]) -> dict[str, Term]:
    """Map each phrase that matches the full name or code of a carrier, airport, city or state to a `Term`."""
    if not phrases:
        return {}
    base_columns = {name: name for name in _CARRIER_COLUMNS}
    base_columns |= {
        f"{name}_{side}": name
        for name in _PLACE_COLUMNS
        for side in ("origem", "destino")
    }
    normalized = F.trim(
        F.regexp_replace(
            F.translate(F.lower("name"), ACCENTED, UNACCENTED), r"[^\p{L}\p{N}]+", " "
        )
    )
    distinct_names = checkpoint(
        wide.unpivot([], list(base_columns), "column", "name").distinct()
    )
    # Safe to collect: each phrase matches only a few rows, one per spelling and column.
    matches = (
        distinct_names.withColumn("phrase", normalized)
        .filter(F.col("phrase").isin(*phrases))
        .collect()
    )
    entities = {}
    for phrase in {match.phrase for match in matches}:
        candidates = [
            (base_columns[match.column], match.name)
            for match in matches
            if match.phrase == phrase
        ]
        column = min(dict(candidates), key=list(base_columns.values()).index)
        spellings = tuple(
            sorted({name for base_column, name in candidates if base_column == column})
        )
        if column.startswith("icao"):
            # Match only the canonical code: the rest of the lake treats padded or lowercase codes as distinct.
            spellings = (phrase.upper(),)
        entities[phrase] = Term(
            "carrier" if column in _CARRIER_COLUMNS else "place",
            InFilter(column, spellings),
            phrase,
        )
    return entities


def _aggregate_segments(
    wide: DataFrame, segments: Sequence[Segment], measures: Sequence[str]
) -> DataFrame:
    """Aggregate `measures` by segment (`cut`) and `label`."""
    group_keys = F.array(
        *(
            _segment_group_key(segment_id, segment)
            for segment_id, segment in enumerate(segments)
        )
    )
    segment_legs = wide.select("*", F.inline(group_keys)).filter(
        F.col("cut").isNotNull()
    )
    group_cols = ["cut", "label"]
    metrics = compute_delay_metrics(
        segment_legs, group_cols, [name for name in measures if name != INHERITED]
    )
    if INHERITED not in measures:
        return metrics
    # A struct join key is null-safe: unlike plain columns, structs match when both labels are null.
    join_key = F.struct(*group_cols).alias("group")
    slopes = regress_evening_delay_by(segment_legs, group_cols).select(
        join_key, F.col("slope").alias(INHERITED)
    )
    return metrics.select("*", join_key).join(slopes, "group", "left").drop("group")


def _get_segment(reading: Reading) -> Segment:
    return reading.columns, reading.filters


def _segment_group_key(segment_id: int, segment: Segment) -> Column:
    """Build a leg's grouping key for a segment, or null if the segment's filters exclude the leg."""
    columns, filters = segment
    values = [F.col(name).cast("string") for name in columns]
    label = F.when(
        any_of(value.isNotNull() for value in values), F.concat_ws(", ", *values)
    )
    group_key = F.struct(F.lit(segment_id).alias("cut"), label.alias("label"))
    return F.when(all_of(leg_filter.condition() for leg_filter in filters), group_key)


def _rank_groups(
    metrics: DataFrame, requests: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Rank the groups that meet each request's volume threshold by its measure. There is one request per table."""
    value = F.coalesce(
        *(
            F.when(F.col("measure") == name, F.col(name).cast("double"))
            for name in measures
        )
    )
    volume = F.when(
        F.col("measure") == GAP, F.least("voos_domesticos", "voos_internacionais")
    ).otherwise(F.col("voos"))
    eligible = (
        metrics.join(F.broadcast(requests), "cut")
        .filter(volume >= F.col("min_flights"))
        .withColumn("value", value)
    )
    sort_keys = [
        F.when(F.col("ascending"), F.col("value"))
        .otherwise(-F.col("value"))
        .asc_nulls_last(),
        "label",
    ]
    ranked = eligible.withColumn(
        "posicao",
        F.row_number().over(Window.partitionBy(*_TABLE_KEY).orderBy(*sort_keys)),
    )
    return ranked.filter(F.col("posicao") <= F.coalesce("length", "posicao")).select(
        *_TABLE_KEY, *_RANKING_COLUMNS
    )
