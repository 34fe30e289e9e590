"""Detection of large clusters of near-duplicate vectors, whose links can be counted without pairwise comparison.

Angular distance satisfies the triangle inequality. Vectors within half the threshold angle of a centre are
therefore all linked to each other, and no vector beyond 1.5 times that angle is linked to any of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from dockmark.llm.multi_index import normalize_rows
from dockmark.shipping import register_module_by_value

register_module_by_value(__name__)

NO_BALL = -1

# Number of sampled vectors to try as cluster seeds, which also bounds the number of balls.
_SEEDS = 512
_MIN_SAMPLED_MEMBERS = 16

# Tolerance that stops floating-point error from moving a vector across either bound.
_MARGIN = 1e-9


@dataclass(frozen=True)
class DenseBalls:
    """Dense clusters defined by unit-vector ``centres`` and the maximum ``angle`` between linked vectors."""

    centres: np.ndarray
    angle: float

    @classmethod
    def find(cls, sample: np.ndarray, threshold: float, min_share: float) -> DenseBalls:
        """Find clusters that contain at least ``min_share`` of a randomly ordered sample of unit vectors."""
        centres = []
        is_unassigned = np.ones(len(sample), bool)
        sample_f32 = sample.astype(np.float32)
        min_members = max(min_share * len(sample), _MIN_SAMPLED_MEMBERS)
        for seed in sample_f32[
            : _SEEDS if threshold > 0 and min_members <= len(sample) else 0
        ]:
            is_member = is_unassigned & (sample_f32 @ seed >= threshold)
            if is_member.sum() >= min_members:
                centres.append(sample[is_member].mean(axis=0))
                is_unassigned &= ~is_member
        return cls(
            normalize_rows(np.reshape(centres, (-1, sample.shape[1]))),
            float(np.arccos(threshold)),
        )

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ball assigned to each unit vector and a mask of the other balls it must probe.

        Neighbouring balls only need to be compared once, so a vector only probes balls with a higher id than its own.
        """
        cosines = vectors @ self.centres.T
        ball_ids = np.arange(len(self.centres))
        is_inside = cosines >= np.cos(self.angle / 2) + _MARGIN
        assigned_ids = np.where(is_inside, ball_ids, NO_BALL).max(
            axis=1, initial=NO_BALL
        )
        return assigned_ids, (cosines >= np.cos(1.5 * self.angle) - _MARGIN) & (
            ball_ids > assigned_ids[:, None]
        )
