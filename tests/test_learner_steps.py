import numpy as np
import pandas as pd

from patrolstream.operators import learners
from patrolstream.plans.learner_queries import mlp_weight_rows


def test_training_goes_on_from_the_saved_step():
    p = learners.PerceptronParams(2, 3, (4,))
    rng = np.random.RandomState(0)
    x, labels = rng.rand(30, 2), rng.randint(1, 4, 30)
    state = learners.mlp_epoch(learners.mlp_initial(p), x, labels, p)
    state[-1] = 1.6  # an average over shards
    reloaded = np.append(state[:-1], mlp_weight_rows(p, 0, state)["step"].iloc[0])
    assert np.array_equal(learners.mlp_epoch(state, x, labels, p), learners.mlp_epoch(reloaded, x, labels, p))
