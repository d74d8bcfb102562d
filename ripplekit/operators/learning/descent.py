"""Full-batch gradient descent for networks, with a fixed learning rate. Each step is one pass over all examples."""

from __future__ import annotations

from collections.abc import Iterator

from ripplekit.operators.learning.backprop import TrainingSet
from ripplekit.operators.learning.network import Network

# Applies to the mean loss; with four examples this equals a learning rate of 1 on the summed loss.
LEARNING_RATE = 4.0


def descend(
    examples: TrainingSet,
    network: Network,
    n_steps: int,
    learning_rate: float = LEARNING_RATE,
) -> Iterator[tuple[int, Network]]:
    """Run ``n_steps`` of gradient descent on the mean loss. The weights are unchanged if there are no examples.

    Yields (step, network) for the initial network (step 0) and after each step.
    """
    yield 0, network
    for step in range(1, n_steps + 1):
        if examples.n_examples:
            _, [gradient] = examples.evaluate(network.vector)
            update = learning_rate / examples.n_examples * gradient
            network = Network.from_vector(network.vector - update, network.n_hidden)
        yield step, network
