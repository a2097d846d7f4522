"""Column-level helpers built from Spark's built-in functions."""

from cinesift.functions.columns import (ACTIONS, CLICK_SCORE, LIKE_SCORE, MAX_GENRE_LEN, RATING_FACTOR,
                                        TOKEN_PATTERN, dot, genre_tokens, normalize, ntz_micros,
                                        parse_vector_text, round9, text_tokens, usable_vector, vector_norm,
                                        vector_text)

__all__ = ["ACTIONS", "CLICK_SCORE", "LIKE_SCORE", "MAX_GENRE_LEN", "RATING_FACTOR", "TOKEN_PATTERN", "dot",
           "genre_tokens", "normalize", "ntz_micros", "parse_vector_text", "round9", "text_tokens",
           "usable_vector", "vector_norm", "vector_text"]
