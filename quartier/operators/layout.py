"""Map a user-supplied customer file to the schema that the enrichment expects."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartier.functions.base import as_column
from quartier.functions.csv_text import whole_number
from quartier.operators.columns import require_columns
from quartier.operators.geocode import STANDARD_ROLES, Roles, split_full_name


@dataclass(frozen=True)
class Layout:
    """Column mapping for a customer file.

    ``roles`` maps each role to its source column. ``full_names`` is True if ``nom`` holds the full name (title,
    first name and surname) in every row, or the name of a flag column that is 1 in the rows where it does.
    """

    roles: Roles = STANDARD_ROLES
    full_names: bool | str = False

    def standardize(
        self, customers: DataFrame, keep: Collection[str] = ()
    ) -> DataFrame:
        """Rename each mapped column to its role name and split full names.

        ``id`` and the columns in ``keep`` are also retained under their original names. Unmapped roles in
        ``STANDARD_ROLES`` are set to null, except ``id_client``, which defaults to ``id``. Mapping a role to a
        missing column raises an error.
        """
        column_mapping = {"id_client": "id"} | self.roles.bound()
        flag_columns = [self.full_names] if isinstance(self.full_names, str) else []
        require_columns(
            customers,
            dict.fromkeys([*column_mapping.values(), *flag_columns]),
            "the customer file",
        )
        if self.full_names and "nom" not in column_mapping:
            raise ValueError(
                "bind the role 'nom' to the column that holds the full name"
            )

        null_defaults = dict.fromkeys(
            STANDARD_ROLES.bound(), F.lit(None).cast("string")
        )
        role_columns = null_defaults | {
            role: as_column(column) for role, column in column_mapping.items()
        }
        retained = {
            name.lower() for name in ("id", *flag_columns, *keep, *role_columns)
        }
        renamed = customers.withColumns(role_columns).drop(
            *(name for name in column_mapping.values() if name.lower() not in retained)
        )
        if not self.full_names:
            return renamed
        return split_full_name(
            renamed, where=whole_number(flag_columns[0]) == 1 if flag_columns else True
        )
