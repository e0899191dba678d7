"""Reading, typing and storing the four bank tables."""

from usagescope.sources.tables import (
    RAW_SCHEMAS,
    TABLE_KEYS,
    DATE_COLUMNS,
    BankTables,
    read_table,
    read_bank_tables,
)
from usagescope.sources.conform import (
    typed_customers,
    typed_logins,
    typed_transactions,
    typed_uses,
    conform_customers,
    conform_login_activity,
    conform_transactions,
    conform_feature_usage,
    unique_logins,
    unique_uses,
)
from usagescope.sources.storage import shared_dir, replace_table, append_new_rows

__all__ = [
    "RAW_SCHEMAS",
    "TABLE_KEYS",
    "DATE_COLUMNS",
    "BankTables",
    "read_table",
    "read_bank_tables",
    "typed_customers",
    "typed_logins",
    "typed_transactions",
    "typed_uses",
    "conform_customers",
    "conform_login_activity",
    "conform_transactions",
    "conform_feature_usage",
    "unique_logins",
    "unique_uses",
    "shared_dir",
    "replace_table",
    "append_new_rows",
]
