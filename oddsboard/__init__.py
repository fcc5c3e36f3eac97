"""oddsboard: blend sportsbook season lines with fantasy-site projections, score them
under league rules, rank draft positions and serve draft-board views, as Spark jobs.

Every operator takes and returns DataFrames and handles any number of capture runs in
one job. Constants of the football domain live in :mod:`oddsboard.presets`.
"""

__all__ = ["presets", "schemas"]
