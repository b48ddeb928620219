"""Readers for feed files, landing tables and JDBC databases."""

from bankflow.sources.files import (
    read_csv_raw,
    read_csv_typed,
    read_json_documents,
    read_jsonl,
)
from bankflow.sources.tables import read_table
