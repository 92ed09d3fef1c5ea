"""The value rules of :mod:`reelbeat.functions.values` written as DuckDB SQL expressions.

They are used by the reference SQL kept beside the operators, which states in plain SQL what
an operator returns over tables registered as views under their own names.
"""

# Numeric value of the rating text (NULL unless a finite decimal number after trimming).
RATING_VALUE = (
    "(CASE WHEN regexp_matches(regexp_replace(rating, '^\\s+|\\s+$', '', 'g'), "
    "'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') "
    "THEN CAST(regexp_replace(rating, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END)"
)
# Four digits of a final "(dddd)" of the title ('' without one, NULL for NULL).
TITLE_YEAR = "regexp_extract(title, '\\(([0-9]{4})\\) *$', 1)"
# Film ids ordered as numbers.
NUMERIC_MOVIE_ID = "TRY_CAST(movieId AS DECIMAL(38,0))"
