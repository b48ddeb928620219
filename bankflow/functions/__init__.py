"""Column expressions built only from Spark's own functions, so they stay inside codegen."""

from bankflow.functions.columns import (
    WHITESPACE,
    batch_label,
    card_key,
    card_last4,
    clean_code,
    iso_text,
    mask_card,
    money,
    normalize_name,
    parse_iso_timestamp,
    utc_date,
)
