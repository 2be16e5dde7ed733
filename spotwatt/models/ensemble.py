"""Common representation for models trained by this package or externally."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc

from spotwatt.market import TARGET_OFFSET
from spotwatt.models import kernels


@dataclass(frozen=True)
class TreeEnsemble:
    """Regression trees that predict ``log1p(price + target_offset)``.

    The prediction is ``base_score`` plus one leaf value per tree. Traversal starts at node 0 and follows
    ``left_node`` when the feature is below ``threshold``, otherwise ``right_node``. Model size is bounded by the
    hyperparameters, regardless of the amount of training data.
    """

    feature_names: tuple[str, ...]
    nodes: pa.Table
    base_score: float = 0.0
    target_offset: float = TARGET_OFFSET
    model_id: int = 1

    @property
    def n_trees(self) -> int:
        """The number of trees."""
        return pc.max(self.nodes["tree_no"]).as_py() + 1

    def first_trees(self, count: int) -> TreeEnsemble:
        """Return the model truncated to its first ``count`` boosting rounds."""
        return replace(
            self, nodes=self.nodes.filter(pc.less(self.nodes["tree_no"], count))
        )

    def followed_by(self, other: TreeEnsemble) -> TreeEnsemble:
        """Return a copy extended with the trees of ``other``, which were fitted to this model's residuals."""
        tree_numbers = pc.add(
            other.nodes["tree_no"], pa.scalar(self.n_trees, pa.int32())
        )
        renumbered = other.nodes.set_column(
            other.nodes.column_names.index("tree_no"), "tree_no", tree_numbers
        )
        return replace(self, nodes=pa.concat_tables([self.nodes, renumbered]))

    def flattened(self, input_names: Sequence[str]) -> kernels.Trees:
        """Convert the trees to flat arrays for scoring feature vectors ordered by ``input_names``."""
        return kernels.flatten(self.nodes, self.base_score, list(input_names))
