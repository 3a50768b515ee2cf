"""Column roles that control how each column is cleaned and encoded."""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

ROLE_NAMES = ("drop", "number", "date", "category")
MAX_ROLES = 1_000_000


@dataclass(frozen=True)
class ColumnRoles:
    """The roles of a table's attributes. Columns missing from the input table are ignored.

    Attributes:
        drop: Columns to remove.
        number: Numbers stored as strings, mixed with tokens such as ``NA``.
        date: Dates stored as strings.
        category: Categorical columns to one-hot encode.
        target: The target column. Never used as a feature.
        ids: Keys and other metadata columns. Never used as features.
        feature_types: Columns without a role are numeric features if they have one of these
            types. ``bigint`` is excluded because such columns tend to be identifiers.
    """

    drop: Collection[str] = ()
    number: Collection[str] = ()
    date: Collection[str] = ()
    category: Collection[str] = ()
    target: str = "target"
    ids: Collection[str] = ()
    feature_types: Collection[str] = ("int", "double")

    @classmethod
    def from_table(
        cls, roles_df: DataFrame, target: str = "target", ids: Collection[str] = ()
    ) -> "ColumnRoles":
        """Load roles from ``column_name`` and ``column_role`` rows, ignoring unknown roles."""
        valid_df = roles_df.filter(f"column_role IN {ROLE_NAMES}").select(
            "column_name", "column_role"
        )
        rows = valid_df.head(MAX_ROLES + 1)
        if len(rows) > MAX_ROLES:
            raise ValueError(
                f"A table of column roles can list at most {MAX_ROLES} columns"
            )
        columns_by_role = {
            role: frozenset(name for name, column_role in rows if column_role == role)
            for role in ROLE_NAMES
        }
        return cls(**columns_by_role, target=target, ids=ids)

    def attributes(self, columns: Iterable[str]) -> list[str]:
        """Return the columns that are neither IDs nor the target, in input order."""
        return [
            name for name in columns if name != self.target and name not in self.ids
        ]

    def having(self, role: str, columns: Iterable[str]) -> list[str]:
        """Return the attributes with the given role (one of ``ROLE_NAMES``), in input order."""
        role_columns = getattr(self, role)
        return [name for name in self.attributes(columns) if name in role_columns]

    def kept(self, columns: Iterable[str]) -> list[str]:
        """Return the attributes that are not dropped, in input order."""
        return [name for name in self.attributes(columns) if name not in self.drop]

    def categories(self, columns: Iterable[str]) -> list[str]:
        """Return the categorical feature columns, in input order."""
        return self.having("category", self.kept(columns))

    def numeric(self, dtypes: Mapping[str, str]) -> list[str]:
        """Return the numeric feature columns, in the order of ``dtypes``."""
        return [
            name
            for name in self.kept(dtypes)
            if name in self.number
            or name in self.date
            or (name not in self.category and dtypes[name] in self.feature_types)
        ]

    def text(self, dtypes: Mapping[str, str]) -> list[str]:
        """Return the non-date string columns, which are the candidates for profiling."""
        date_columns = set(self.having("date", dtypes))
        return [
            name
            for name, dtype in dtypes.items()
            if dtype == "string" and name not in date_columns
        ]
