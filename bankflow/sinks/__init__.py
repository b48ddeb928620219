"""Writers: catalog tables (plain, partitioned, partition-replacing) and JSON Lines folders."""

from bankflow.sinks.tables import (
    ensure_schema,
    save_table,
    table_exists,
    write_jsonl,
    write_partitions,
)
