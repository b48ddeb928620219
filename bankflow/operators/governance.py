"""Governed views: masked card numbers and country row filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankflow.functions.columns import clean_code, mask_card


def masked_card_view(auths: DataFrame) -> DataFrame:
    """Authorisations with ``card_number`` replaced by ``masked_card`` in the same place."""
    cols = [mask_card("card_number").alias("masked_card") if c == "card_number" else F.col(c) for c in auths.columns]
    return auths.select(*cols)


def row_filtered_view(txn: DataFrame, allowed_countries: list[str]) -> DataFrame:
    """Transactions whose cleaned country code is in ``allowed_countries``; rows unchanged."""
    allowed = [c.strip().upper() for c in allowed_countries]
    return txn.where(clean_code("country_code").isin(allowed))
