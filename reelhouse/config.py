"""Parameters of the film warehouse, with the catalogue's conventions as defaults."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FilmConfig:
    """Constants of the cleaning rules and of the analytical questions.

    ``current_year`` is a fixed literal, not the clock, so that a rebuild of
    old data gives the same tables.
    """

    sentinel: str = "\\N"
    list_sep: str = ","
    title_type: str = "movie"
    current_year: int = 2026
    first_year: int = 1874
    runtime_min: int = 1
    runtime_max: int = 800
    rating_min: float = 0.0
    rating_max: float = 10.0
    votes_min: int = 0
    min_votes: int = 1000
    min_group_size: int = 50
    min_films: int = 5
    top_k: int = 15
    # Runtime bands: left-closed edges in minutes and their labels (en dashes).
    runtime_edges: tuple[int, ...] = (60, 90, 120, 150)
    runtime_labels: tuple[str, ...] = (
        "< 60 min", "60–89 min", "90–119 min", "120–149 min", "150+ min",
    )
    # Vote-count bands: left-closed edges and their labels (en dashes).
    vote_edges: tuple[int, ...] = (1000, 10000, 100000)
    vote_labels: tuple[str, ...] = ("< 1k", "1k–10k", "10k–100k", "100k+")
    quantile_error: float = 0.01
    fence_factor: float = 1.5
    # Ratings carry one decimal; exact means aggregate them as integer tenths.
    rating_scale: int = 1

    @property
    def last_year(self) -> int:
        return self.current_year + 1


DEFAULT = FilmConfig()
