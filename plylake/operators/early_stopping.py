"""Early stopping for arena matches using Wald's sequential probability ratio test (SPRT).

The test compares two hypotheses: a win rate just above the promotion threshold and one just below
it. It processes games in completion order and stops as soon as the likelihood ratio crosses a
decision bound. Any later games were not needed for the decision.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plylake.operators import arena
from plylake.operators.arena import PAIRING_KEY, PROMOTION_WIN_RATE
from plylake.operators.numbering import with_row_number
from plylake.scratch import ScratchDir


@dataclass(frozen=True)
class StoppingRule:
    """SPRT parameters. A challenger whose true win rate is at least `margin` away from `threshold`
    is misclassified with a probability of at most approximately `error`."""

    threshold: float = PROMOTION_WIN_RATE
    margin: float = 0.05
    error: float = 0.05

    def __post_init__(self):
        if not 0 < self.margin < min(self.threshold, 1 - self.threshold):
            raise ValueError(
                "The margin must be positive and keep both rates between 0 and 1."
            )
        if not 0 < self.error < 0.5:
            raise ValueError("The error must lie between 0 and a half.")

    def evidence(self, wins: Column, non_wins: Column) -> Column:
        """Return the log-likelihood ratio, scaled so that >= 1 promotes and <= -1 rejects."""
        p0 = self.threshold - self.margin
        p1 = self.threshold + self.margin
        log_ratio = wins * math.log(p1 / p0) + non_wins * math.log((1 - p1) / (1 - p0))
        return log_ratio / math.log((1 - self.error) / self.error)


def running_tally(engine_games: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return each arena game with its pairing's cumulative `games` and challenger `wins`.

    Games are ordered by finished_at, then game_id. The data may be heavily skewed toward one
    pairing, so this avoids a window partitioned by pairing. Instead, the cumulative wins are
    derived from two row numbers: one per pairing and one per (pairing, won).
    """
    games = arena.score_games(engine_games).withColumn("won", F.expr("score = 1"))
    numbered_df = with_row_number(
        games, ["finished_at", "game_id"], scratch, PAIRING_KEY
    ).selectExpr(*PAIRING_KEY, "game_id", "won", "row_number + 1 AS games")
    return with_row_number(
        numbered_df, ["games"], scratch, [*PAIRING_KEY, "won"]
    ).selectExpr(
        *PAIRING_KEY,
        "game_id",
        "games",
        "if(won, row_number + 1, games - row_number - 1) AS wins",
    )


def decide_early_stopping(
    engine_games: DataFrame, scratch: ScratchDir, rule: StoppingRule = StoppingRule()
) -> DataFrame:
    """Return the SPRT `verdict` per pairing: promote, reject, or open if more games are needed.

    `games_needed` is how many of the `games` it took to reach the verdict. For comparison,
    `passes_gate` is the threshold check over all games. In both, draws and unfinished games count
    against the challenger.
    """
    evidence = rule.evidence(F.col("wins"), F.expr("games - wins"))
    return (
        running_tally(engine_games, scratch)
        .withColumn("evidence", evidence)
        .groupBy(*PAIRING_KEY)
        .agg(
            F.expr("max(games) AS games"),
            F.expr("max(wins) AS wins"),
            F.expr("min(if(abs(evidence) >= 1, games, NULL)) AS games_needed"),
            F.expr("min(if(evidence >= 1, games, NULL)) AS promoted_after"),
        )
        .select(
            *(*PAIRING_KEY, "games", "wins", "games_needed"),
            F.expr("""CASE WHEN games_needed IS NULL THEN 'open'
                        WHEN games_needed = promoted_after THEN 'promote'
                        ELSE 'reject' END AS verdict"""),
            arena.passes_gate(F.expr("wins / games"), rule.threshold).alias(
                "passes_gate"
            ),
        )
    )
