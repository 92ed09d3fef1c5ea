"""Column expressions shared by the operators: value parsing, title, genre, tag and artist rules."""

from reelbeat.functions.values import (
    artist_initial,
    artist_key,
    artist_names,
    decade,
    distinct_genres,
    event_time,
    genre_list,
    in_star_range,
    is_half_star,
    numeric_id,
    rating_value,
    strip_space,
    strip_title,
    tag_form,
    title_year,
    utc_date,
    year_number,
)

__all__ = [
    "artist_initial",
    "artist_key",
    "artist_names",
    "decade",
    "distinct_genres",
    "event_time",
    "genre_list",
    "in_star_range",
    "is_half_star",
    "numeric_id",
    "rating_value",
    "strip_space",
    "strip_title",
    "tag_form",
    "title_year",
    "utc_date",
    "year_number",
]
