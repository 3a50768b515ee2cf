"""The numeric feature block: cleaned numbers and dates, normalized to unit length per row."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from broadsheet.functions.sql import typed_literal
from broadsheet.functions.vectors import rescale_for_norm, width_metadata
from broadsheet.operators.cleaning import number_array
from broadsheet.operators.vectors import normalize
from broadsheet.roles import ColumnRoles
from broadsheet.table import Table, column_types


@dataclass(frozen=True)
class NumericBlock:
    """The numeric feature columns in slot order, and the subset that are dates."""

    columns: Sequence[str] = ()
    dates: Sequence[str] = ()

    @classmethod
    def from_roles(cls, roles: ColumnRoles, types: Mapping[str, str]) -> "NumericBlock":
        """Build the block from a table's column roles and types."""
        columns = roles.numeric(types)
        return cls(columns, roles.having("date", columns))

    @property
    def width(self) -> int:
        """The number of features."""
        return len(self.columns)

    def values(self, table: Table) -> tuple[list[str], Column]:
        """Return the column order and values before imputation and scaling; see ``number_array``."""
        return number_array(table, self.columns, self.dates)

    def scale(
        self, df: DataFrame, column_order: Sequence[str], output: str
    ) -> DataFrame:
        """Replace ``_values``, given in ``column_order``, with unit vectors in slot order."""
        positions = {name: i for i, name in enumerate(column_order)}
        source_positions = typed_literal(
            [positions[name] for name in self.columns], "array<int>"
        )
        imputed_sql = f"transform(_values, (_, slot) -> coalesce(_values[{source_positions}[slot]], 0D))"
        return (
            df.withColumn("_values", expr(imputed_sql))
            .withColumn("_raw", array_to_vector(expr(rescale_for_norm("_values"))))
            .transform(normalize, "_raw", output)
            .drop("_values", "_raw")
            .withMetadata(output, width_metadata(self.width))
        )


def encode_numerical(
    df: DataFrame, roles: ColumnRoles = ColumnRoles(), output: str = "numeric"
) -> DataFrame:
    """Add the numeric features as a vector column.

    Raw tables require explicit ``roles``. Cleaned tables can use the default, which selects every
    int and double column except the target.
    """
    block = NumericBlock.from_roles(roles, column_types(df))
    column_order, values = block.values(df)
    return block.scale(df.withColumn("_values", values), column_order, output)
