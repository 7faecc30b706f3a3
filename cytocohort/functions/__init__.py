"""Column expressions shared by the operators."""

from cytocohort.functions.numeric import chi_square_tail, erfc, percent_of_total, round_half_up, two_sided_normal_p
from cytocohort.functions.text import clean, is_missing, is_not_whole, is_token, is_whole, whole_value

__all__ = [
    "chi_square_tail",
    "clean",
    "erfc",
    "is_missing",
    "is_not_whole",
    "is_token",
    "is_whole",
    "percent_of_total",
    "round_half_up",
    "two_sided_normal_p",
    "whole_value",
]
