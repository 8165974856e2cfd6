"""Column expressions shared by the operators."""

from starwright.functions.parsing import (
    blank_to_null,
    is_blank,
    parse_day_first_date,
    parse_money,
    parse_row_id,
    clean_postal_code,
    is_money_text,
    postal_code_number,
)

__all__ = [
    "blank_to_null", "is_blank", "parse_day_first_date", "parse_money", "parse_row_id",
    "clean_postal_code", "is_money_text", "postal_code_number",
    
]
