"""Tree hyperparameter search that persists its scores to a table so it can be stopped and resumed."""

import hashlib
from collections.abc import Sequence

from pyspark.sql.types import StructType

from forecourt.ml.trees.learner import TreeLearner
from forecourt.ml.trees.setting import TreeSetting
from forecourt.ml.tuning import FoldScore
from forecourt.session import create_local_df, map_concurrently
from forecourt.sources.stepwise import AppendedTable

SCORE_SCHEMA = (
    "setting struct<kind string, max_depth int, max_bins int, num_trees int, step_size double>,"
    " fold int, n_fit bigint, n_held bigint, rmse double"
)


def score_resumably(
    learner: TreeLearner, param_grid: Sequence[TreeSetting], output_dir: str
) -> list[FoldScore]:
    """Run the trials missing from the table in ``output_dir``, saving each as it finishes, and return all scores.

    The table path includes a hash of the parameter grid and the training data, so stale scores are
    never reused after either changes.
    """
    spark = learner.spark
    trials = learner.trials(param_grid, learner.folds)
    digest = hashlib.sha256(repr((learner.fingerprint(), trials)).encode()).hexdigest()[
        :16
    ]
    scores_table = AppendedTable(
        spark, f"{output_dir}/scores-{digest}", StructType.fromDDL(SCORE_SCHEMA)
    )

    def score_and_store(step: int) -> None:
        scores_table.write(
            step,
            create_local_df(
                spark, learner.score(*trials[step]), scores_table.schema
            ).coalesce(1),
        )

    map_concurrently(
        spark,
        score_and_store,
        [step for step in range(len(trials)) if not scores_table.has(step)],
    )
    return sorted(
        FoldScore(TreeSetting(*params), *fields)
        for params, *fields in scores_table.read().collect()
    )
