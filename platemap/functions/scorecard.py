"""The site scoring model: a sum of piecewise-linear terms, one per feature, stored as a table."""

from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from platemap.checkpoints import materialize_for_join
from platemap.functions.features import FEATURES
from platemap.functions.sql import array, double, exprs, aliased
from platemap.schemas import MODEL_SEGMENTS, to_ddl
from platemap.tasks import parallelism

# Models with up to this many segments are inlined in the query plan; larger ones are joined.
INLINE_SEGMENTS = 1_000

# Only sites above this raw score are graded. The grade is the shifted, capped score in tenths.
ABOVE_SCORE_THRESHOLD = "raw_score > 0.1D"
GRADE = f"CASE WHEN {ABOVE_SCORE_THRESHOLD} THEN double(floor(least(raw_score + 0.2D, 0.92D) * 10)) END"


class Segment(NamedTuple):
    """One linear segment of a term. ``kind`` is ``null``, ``lt``, ``le`` or ``else``."""

    segment_id: int
    feature: str
    seq: int
    kind: str
    bound: float | None
    slope: float
    intercept: float

    def condition(self) -> str:
        """Build the segment's predicate; an unknown kind or a missing bound never matches."""
        bound = "NULL" if self.bound is None else double(self.bound)
        return {
            "null": f"{self.feature} IS NULL",
            "lt": f"{self.feature} < {bound}",
            "le": f"{self.feature} <= {bound}",
            "else": "true",
        }.get(self.kind, "false")


class Scorecard:
    """A model inlined as SQL expressions over the feature columns.

    A short ``CASE`` selects each feature's segment, whose coefficients are then looked up in
    constant arrays. Inlining every segment's formula would make the generated code too large to
    compile well, and about fifteen times slower.
    """

    def __init__(self, segments: Iterable[Segment]):
        self.segments = sorted(
            segments, key=lambda segment: (segment.seq, segment.segment_id)
        )

    @staticmethod
    def from_table(model_df: DataFrame) -> "Scorecard":
        """Load a model from a segments table, using a join if it is too large to inline."""
        rows = model_df.select(*Segment._fields).take(INLINE_SEGMENTS + 1)
        if len(rows) > INLINE_SEGMENTS:
            return JoinedScorecard(model_df)
        return Scorecard(Segment(*row) for row in rows)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame of segments."""
        columns = {
            name: [getattr(s, name) for s in self.segments] for name in Segment._fields
        }
        return spark.createDataFrame(
            pa.table(columns), to_ddl(MODEL_SEGMENTS)
        ).coalesce(1)

    def with_pieces(self, features_df: DataFrame) -> DataFrame:
        """Add the matching-segment columns from ``pieces`` to ``features_df``."""
        return features_df.selectExpr("*", *aliased(self.pieces()))

    def pieces(self) -> dict[str, str]:
        """Return each feature's first matching segment, as columns the other expressions need."""
        columns = {}
        for feature in FEATURES:
            conditions = [
                *(segment.condition() for segment in self._of(feature)),
                "true",
            ]
            cases = " ".join(
                f"WHEN {condition} THEN {i}" for i, condition in enumerate(conditions)
            )
            columns[f"piece_{feature}"] = f"CASE {cases} END"
        return columns

    def segment_id(self, feature: str) -> str:
        """Return the id of the feature's matching segment, or null if none matches."""
        ids = [f"{segment.segment_id}L" for segment in self._of(feature)]
        return _segment_value(feature, [*ids, "bigint(NULL)"])

    def term(self, feature: str) -> str:
        """Compute the feature's score contribution, treating null as 0; 0 if no segment matches."""
        slopes = [double(segment.slope) for segment in self._of(feature)]
        intercepts = [double(segment.intercept) for segment in self._of(feature)]
        slope, intercept = (
            _segment_value(feature, [*values, "0D"]) for values in (slopes, intercepts)
        )
        return f"({slope} * coalesce({feature}, 0) + {intercept})"

    def raw_score(self) -> str:
        """Sum the terms, wrapped in ``explode`` so downstream filters do not recompute the sum."""
        return (
            f"explode(array({' + '.join(self.term(feature) for feature in FEATURES)}))"
        )

    def _of(self, feature: str) -> list[Segment]:
        return [segment for segment in self.segments if segment.feature == feature]


class JoinedScorecard(Scorecard):
    """A model kept in a DataFrame, as one sorted array of segments per feature.

    The join is salted: ``lookup`` replicates the arrays for each salt value (``lane``), and each
    feature row is hashed to one of them. This distributes the join even if the model is too large
    to broadcast.
    """

    def __init__(self, model_df: DataFrame):
        self._table = model_df
        num_salts = parallelism(model_df.sparkSession)
        segment = "struct(seq, segment_id, kind, bound, slope, intercept)"
        segment_arrays = (
            f"sort_array(collect_list({segment}) FILTER (WHERE feature = '{name}')) segments_{name}"
            for name in FEATURES
        )
        self.lookup, _ = materialize_for_join(
            model_df.agg(*exprs(*segment_arrays)).selectExpr(
                "*", f"explode(sequence(1, {num_salts})) AS lane"
            )
        )
        self.same_lane = f"lane = pmod(hash({', '.join(FEATURES)}), {num_salts}) + 1"

    def to_table(self, spark: SparkSession) -> DataFrame:
        return self._table

    def with_pieces(self, features_df: DataFrame) -> DataFrame:
        joined_df = features_df.join(self.lookup, *exprs(self.same_lane))
        return joined_df.selectExpr(*features_df.columns, *aliased(self.pieces()))

    def pieces(self) -> dict[str, str]:
        predicate = """CASE piece.kind WHEN 'null' THEN {0} IS NULL WHEN 'lt' THEN {0} < piece.bound
            WHEN 'le' THEN {0} <= piece.bound WHEN 'else' THEN true END"""
        return {
            f"piece_{name}": f"get(filter(segments_{name}, piece -> {predicate.format(name)}), 0)"
            for name in FEATURES
        }

    def segment_id(self, feature: str) -> str:
        return f"piece_{feature}.segment_id"

    def term(self, feature: str) -> str:
        segment = f"piece_{feature}"
        return f"coalesce({segment}.slope * coalesce({feature}, 0) + {segment}.intercept, 0D)"


def _segment_value(feature: str, values: list[str]) -> str:
    return f"get({array(values)}, piece_{feature})"
