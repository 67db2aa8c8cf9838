"""Build dimension tables from distinct values and replace those values with surrogate keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rehouse.functions.conditions import any_of
from rehouse.functions.sql_text import column, lower_case, quoted
from rehouse.operators.joins import lookup_join
from rehouse.operators.ordering import assign_ordered_row_ids, assign_row_ids


@dataclass(frozen=True)
class Dimension:
    """A dimension table built from one string column. Null, empty and over-length values are excluded.

    With ``ignore_case``, values that are equal in lower case map to one member, as in a case-insensitive database.
    With ``in_name_order``, surrogate keys are assigned in code point order of the names, which requires a sort.
    """

    name: str
    column: str
    id_column: str
    name_column: str
    max_length: int | None = None
    ignore_case: bool = False
    in_name_order: bool = False

    def members(self, df: DataFrame, order: str | None = None) -> DataFrame:
        """Return the distinct member names with their ``n_rows``. Casing is taken from the first row by ``order``."""
        value = column(self.column).cast("string")
        has_valid_length = (
            value != ""
            if self.max_length is None
            else F.length(value).between(1, self.max_length)
        )
        canonical_name = (
            F.min_by(value, order or value) if self.ignore_case else F.col("_identity")
        )
        grouped = (
            df.where(has_valid_length)
            .withColumn("_identity", self._identity(self.column))
            .groupBy("_identity")
        )
        return grouped.agg(
            canonical_name.alias(self.name_column), F.count("*").alias("n_rows")
        ).drop("_identity")

    def extract(self, df: DataFrame, order: str | None = None) -> DataFrame:
        """Return the members with their ``n_rows`` and surrogate keys starting at 1."""
        return self._numbered(self.members(df, order), 0)

    def additions(
        self,
        df: DataFrame,
        dimension_df: DataFrame,
        last_id: int,
        order: str | None = None,
    ) -> DataFrame:
        """Return the members of ``df`` missing from ``dimension_df``, with surrogate keys after ``last_id``."""
        members_df = self.members(df, order).withColumn(
            "_identity", self._identity(self.name_column)
        )
        new_members_df = members_df.join(
            dimension_df.select(self._identity(self.name_column).alias("_identity")),
            "_identity",
            "left_anti",
        )
        return self._numbered(new_members_df.select(column(self.name_column)), last_id)

    def link(
        self, df: DataFrame, dimension_df: DataFrame, like: DataFrame | None = None
    ) -> DataFrame:
        """Replace each member name in ``df`` with its surrogate key, or null if there is no match."""

        def with_join_key(source_df: DataFrame) -> DataFrame:
            return source_df.withColumn("_identity", self._identity(self.column))

        lookup_df = dimension_df.select(
            self._identity(self.name_column).alias("_identity"), column(self.id_column)
        )
        joined_df = lookup_join(
            with_join_key(df),
            lookup_df,
            "_identity",
            like=None if like is None else with_join_key(like),
        )
        return joined_df.select(
            *(
                quoted(self.id_column if name == self.column else name)
                for name in df.columns
            )
        )

    def _numbered(self, members_df: DataFrame, last_id: int) -> DataFrame:
        if self.in_name_order:
            return assign_ordered_row_ids(
                members_df, self.id_column, self.name_column, last_id
            )
        return assign_row_ids(members_df, self.id_column, [self.name_column], last_id)

    def _identity(self, name: str) -> Column:
        cast_sql = f"CAST({quoted(name)} AS string)"
        return F.expr(lower_case(cast_sql) if self.ignore_case else cast_sql)


@dataclass(frozen=True)
class CompositeDimension:
    """A dimension table of the distinct combinations of several columns, which can be restored losslessly.

    Nulls and empty strings count as values; only the all-null combination is excluded. To snowflake dimensions,
    include the id column of one in the ``columns`` of the next.
    """

    name: str
    id_column: str
    columns: tuple[str, ...]

    def extract(self, df: DataFrame) -> DataFrame:
        combinations_df = (
            df.where(self._is_filled()).select(*map(quoted, self.columns)).distinct()
        )
        return assign_row_ids(combinations_df, self.id_column, self.columns)

    def link(self, df: DataFrame, dimension_df: DataFrame) -> DataFrame:
        """Replace the dimension columns in ``df`` with the surrogate key."""
        join_key = F.struct(*map(quoted, self.columns)).alias("_combination")
        joined_df = lookup_join(
            df.select("*", join_key),
            dimension_df.select(join_key, self.id_column),
            "_combination",
        )
        return joined_df.drop("_combination", *self.columns)

    def restore(self, df: DataFrame, dimension_df: DataFrame) -> DataFrame:
        """Join the dimension columns back onto ``df``, keeping the surrogate key."""
        return lookup_join(df, dimension_df, self.id_column)

    def _is_filled(self) -> Column:
        return any_of(column(name).isNotNull() for name in self.columns)
