"""Conform rows to a target schema of typed, range-constrained, non-nullable columns."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from stowline.functions.defaults import coalesce_default
from stowline.operators.parsing import with_pushdown_barrier
from stowline.scratch import staged_in_files


@dataclass(frozen=True)
class TargetColumn:
    """A column in the target schema.

    Values are validated in one of two ways: `convert` maps a source value to its stored value, or to null
    if it is invalid, or `limits` sets an inclusive numeric range.
    """

    name: str
    kind: DataType
    convert: Callable[[Column], Column] | None = None
    limits: tuple[int, int] | None = None

    @property
    def can_refuse(self) -> bool:
        """Whether values in this column can fail validation."""
        return self.convert is not None or self.limits is not None

    def fitted(self) -> Column:
        """Convert the source column of the same name to the target type. Null or invalid values yield null."""
        if self.convert:
            return self.convert(F.col(self.name))
        cast_sql = f"CAST(`{self.name}` AS {self.kind.simpleString()})"
        if self.limits is None:
            return F.expr(cast_sql)
        min_value, max_value = self.limits
        return F.expr(
            f"CASE WHEN `{self.name}` BETWEEN {min_value} AND {max_value} THEN {cast_sql} END"
        )


def require_columns(df: DataFrame, col_names: Iterable[str]) -> None:
    """Raise a ValueError if `df` is missing any of the given columns."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in col_names if name not in existing_cols]
    if missing_cols:
        raise ValueError(f"Missing columns: {', '.join(missing_cols)}")


def fill_defaults(df: DataFrame, col_names: Iterable[str]) -> DataFrame:
    """Replace nulls in the given columns with the default value for each column's type."""
    return df.withColumns(
        {name: coalesce_default(name, df.schema[name].dataType) for name in col_names}
    )


def conform(df: DataFrame, targets: Sequence[TargetColumn]) -> DataFrame:
    """Convert the target columns, matched by name, and fill their nulls with defaults.

    Other columns pass through and no rows are dropped. Adds `unfit_fields`, a comma-separated list of the
    columns whose non-null value failed validation. It is empty for valid rows.
    """
    require_columns(df, [target.name for target in targets])
    constrained_targets = [target for target in targets if target.can_refuse]
    temp_cols = {
        target.name: f"_fitted_{target.name}" for target in constrained_targets
    }
    converted_df = df.withColumns(
        {temp_cols[target.name]: target.fitted() for target in constrained_targets}
    )
    violations = [
        F.expr(
            f"CASE WHEN `{name}` IS NOT NULL AND `{temp_cols[name]}` IS NULL THEN '{name}' END"
        )
        for name in temp_cols
    ]
    output_exprs = {
        target.name: coalesce_default(
            temp_cols.get(target.name, target.name), target.kind
        )
        for target in targets
    }
    validated_df = with_pushdown_barrier(
        converted_df, "unfit_fields", F.concat_ws(",", *violations)
    )
    return validated_df.withColumns(output_exprs).drop(*temp_cols.values())


def invalid_field_names() -> Column:
    """Return a rejected row's `unfit_fields` as an array."""
    return F.split("unfit_fields", ",")


def reject_where(conformed: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Reject currently accepted rows that match any per-column condition. Existing rejections are unchanged."""
    new_violations = F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
    return conformed.withColumn(
        "unfit_fields",
        F.when(is_rejected(), F.col("unfit_fields")).otherwise(new_violations),
    )


def waive_violations(conformed: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Ignore validation failures in the given columns. The invalid values remain replaced by defaults."""
    return conformed.withColumn(
        "unfit_fields",
        F.concat_ws(",", F.array_except(invalid_field_names(), F.lit([*col_names]))),
    )


def is_rejected() -> Column:
    """Return a predicate that is true for conformed rows that failed validation."""
    return F.col("unfit_fields") != ""


def get_accepted_rows(conformed: DataFrame) -> DataFrame:
    """Return the conformed rows that passed validation."""
    return conformed.filter(~is_rejected()).drop("unfit_fields")


def get_rejected_rows(conformed: DataFrame) -> DataFrame:
    """Return the conformed rows that failed validation, with the reason in `rejection`."""
    reason = F.concat(F.lit("invalid "), "unfit_fields")
    return (
        conformed.filter(is_rejected())
        .withColumn("rejection", reason)
        .drop("unfit_fields")
    )


def keep_rejected_payloads(conformed: DataFrame) -> DataFrame:
    """Null out the raw payloads of accepted topic records, which would otherwise dominate the staged data."""
    payload = F.when(is_rejected(), F.col("msg_value"))
    return conformed.withColumn("msg_value", payload).drop(
        "topic", "msg_time_type", "msg_key", "mistyped"
    )


@contextmanager
def sorted_out(conformed: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the (accepted, rejected) rows of a full table, computed once and staged in separate files."""
    with staged_in_files(
        conformed.withColumn("is_rejected", is_rejected()), "is_rejected"
    ) as staged_df:
        accepted_df, rejected_df = (
            staged_df.filter(F.col("is_rejected") == flag).drop("is_rejected")
            for flag in (False, True)
        )
        yield accepted_df.drop("unfit_fields"), get_rejected_rows(rejected_df)
