"""Two character Markov chains, of random strings and of ordinary identifiers, and their contest.

Counting and scoring are built-in functions. Only the table of transition counts, whose size the
alphabet fixes, leaves the cluster.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendertill.llm.arrays import let, total

ALPHABET = string.ascii_letters + string.digits + "+/_-"

# State 0 stands for the start of a string, and for any character outside the alphabet.
_NUM_STATES = len(ALPHABET) + 1
# Each state borrows this many transitions from the chain's overall character frequencies.
_PRIOR_STRENGTH = 20


@dataclass(frozen=True)
class RandomnessModel:
    """For each pair of states, the log of how much likelier that step is in a random string."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, text: Column) -> Column:
        """How many nats likelier the string is as a random one than as an identifier."""
        table = F.lit(np.array(self.log_ratios))
        return total(
            F.transform(_transitions(text), lambda step: F.get(table, step)), "double"
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both chains on all rows of ``samples``: a ``string`` and whether it ``is_random``.

    Rows with a null are passed over. A chain without samples favours no character.
    """
    steps = samples.select(
        "is_random", F.explode(_transitions(F.col("string"))).alias("step")
    )
    counts = steps.groupBy("is_random", "step").count().collect()
    random, ordinary = (
        _log_probabilities(
            Counter({step: n for label, step, n in counts if label is wanted})
        )
        for wanted in (True, False)
    )
    return RandomnessModel(tuple(round(a - b, 4) for a, b in zip(random, ordinary)))


def _transitions(text: Column) -> Column:
    """``previous state * _STATES + state`` for each character that is in the alphabet."""

    def steps(states: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            return F.when(
                state > 0,
                F.coalesce(F.get(states, i - 1), F.lit(0)) * _NUM_STATES + state,
            )

        return F.array_compact(F.transform(states, step))

    characters = F.array_remove(F.split(text, ""), "")
    return let(
        F.transform(characters, lambda one: F.position(one, F.lit(ALPHABET))), steps
    )


def _log_probabilities(counts: Counter) -> list[float]:
    """The smoothed log probability of every step, in order of its number."""
    states = range(_NUM_STATES)
    arrivals = [
        1 + sum(counts[source * _NUM_STATES + to] for source in states) for to in states
    ]
    borrowed = [_PRIOR_STRENGTH * n / sum(arrivals) for n in arrivals]
    result = []
    for source in states:
        row = [counts[source * _NUM_STATES + to] + borrowed[to] for to in states]
        result += [math.log(n / sum(row)) for n in row]
    return result
