"""Constants shared by the cohort-ranking jobs."""

from __future__ import annotations

# Site the fetched pages came from; profile and search addresses are built on it.
SITE_BASE = "https://hoops.example.net"

# Places on a board and the marks for players without a pick.
SLOTS = 60
UNRANKED_EVAL = SLOTS + 1  # undrafted rows in evaluation and neural training
UNRANKED_TREE = 999  # undrafted rows in tree and linear training

# The 16 advanced statistics of a cohort row, in stored order.
STAT_COLUMNS = [
    "ts_pct", "efg_pct", "orb_pct", "drb_pct", "trb_pct", "ast_pct", "tov_pct",
    "stl_pct", "blk_pct", "usg_pct", "total_s_pct", "ppr", "pps", "ortg", "drtg", "per",
]

# Feature lists of the four model presets.
LINEAR_FEATURES = ["age", "ts_pct", "efg_pct", "orb_pct", "drb_pct", "trb_pct", "ortg", "drtg"]
TREE_NUMERIC = ["wt", "age", "gp"] + STAT_COLUMNS
TREE_FEATURES = TREE_NUMERIC + ["team_code", "pos_code"]
NEURAL_STATS = [c for c in STAT_COLUMNS if c not in ("total_s_pct", "ppr", "pps")]
NEURAL_FEATURES = (["cm", "wt", "age", "gp"] + NEURAL_STATS
                   + ["ratio", "bmi", "guard", "forward", "center", "hybrid"])

# Numeric features that impute_mean fills.
MEAN_FILL_FEATURES = ["wt", "age", "gp"] + STAT_COLUMNS

DEFAULT_HOLDOUT = 2016
