"""The Adam optimiser (Kingma and Ba, 2015), for models that are fitted on a bounded sample."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import zip_longest

import numpy as np
from numpy.typing import ArrayLike

_BETA1 = 0.9
_BETA2 = 0.95


class Adam:
    """Adam optimiser that updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]) -> None:
        self._parameters = parameters
        self._moments = [
            np.zeros((2, *param.shape), param.dtype) for param in parameters
        ]
        self._steps = 0

    def step(
        self,
        gradients: Sequence[np.ndarray],
        size: float,
        l1_penalties: Sequence[ArrayLike] = (),
    ) -> None:
        """Apply one update with learning rate ``size``.

        ``l1_penalties`` apply to the leading parameter arrays by soft thresholding, which produces exact zeros.
        """
        self._steps += 1
        param_states = zip_longest(
            self._parameters, gradients, self._moments, l1_penalties, fillvalue=0.0
        )
        for param, gradient, (first_moment, second_moment), penalty in param_states:
            first_moment += (1 - _BETA1) * (gradient - first_moment)
            second_moment += (1 - _BETA2) * (gradient**2 - second_moment)
            adaptive_lr = size / (
                np.sqrt(second_moment / (1 - _BETA2**self._steps)) + penalty + 1e-7
            )
            param -= adaptive_lr * first_moment / (1 - _BETA1**self._steps)
            param -= np.clip(param, -adaptive_lr * penalty, adaptive_lr * penalty)
