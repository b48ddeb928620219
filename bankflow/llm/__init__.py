"""Operations for preparing training text at scale: tokenizing, scoring, de-duplicating,
filtering, redacting and mixing documents. ``jobs`` holds ready-made jobs over a folder of tables."""
