"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

The cell follows Cho et al. (2014). Arrays have shape (step, feature, window). Both directions
run in a single loop, stacked along an extra axis of length 2.
"""

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * x) + 0.5


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights. Each direction's rows are ordered: update gate, reset gate, candidate state."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "recurrent": rng.normal(
            0, 0.3 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": np.zeros(2 * hidden_size),
        "output": rng.normal(0, 0.1, 2 * hidden_size),
        "offset": np.zeros(1),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


class ForwardPass:
    """A forward pass that computes one logit per padded window. ``mask`` is true at non-padding steps."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        for_training: bool = False,
    ):
        self.weights = weights
        self.inputs = _stack_bidirectional(inputs)
        self.tape = []
        self.hidden = hidden_size = weights["recurrent"].shape[2]
        states = np.zeros(
            (len(inputs) + 1, 2, hidden_size, inputs.shape[2]), inputs.dtype
        )
        for step, step_mask in enumerate(
            _stack_bidirectional(mask[:, None].astype(inputs.dtype))
        ):
            x_proj = weights["input"] @ self.inputs[step] + weights["bias"]
            h_proj = weights["recurrent"] @ states[step]
            gates = sigmoid(x_proj[:, : 2 * hidden_size] + h_proj[:, : 2 * hidden_size])
            update = gates[:, :hidden_size] * step_mask
            reset = gates[:, hidden_size:]
            candidate = np.tanh(
                x_proj[:, 2 * hidden_size :] + reset * h_proj[:, 2 * hidden_size :]
            )
            states[step + 1] = states[step] + update * (candidate - states[step])
            if for_training:
                self.tape.append(
                    (update, reset, candidate, h_proj[:, 2 * hidden_size :])
                )
        self.earlier = states[:-1]
        self.states = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
        scores = np.where(mask, weights["attention"] @ self.states, -np.inf)
        self.attention = np.exp(scores - scores.max(axis=0))
        self.attention /= self.attention.sum(axis=0)
        self.votes = weights["output"] @ self.states + weights["offset"]
        self.logits = (self.attention * self.votes).sum(axis=0)

    def gradients(
        self, window_indices: np.ndarray, grad_logits: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``grad_logits`` for the selected windows and return the weight and input gradients."""
        weights, hidden_size = self.weights, self.hidden
        activations = (
            self.inputs,
            self.earlier,
            self.states,
            self.attention,
            self.votes,
            *zip(*self.tape),
        )
        (
            inputs,
            prev_states,
            states,
            attention,
            step_logits,
            update,
            reset,
            candidate,
            h_proj,
        ) = (np.take(values, window_indices, axis=-1) for values in activations)
        grad_step_logits = attention * grad_logits
        grad_scores = grad_step_logits * (step_logits - self.logits[window_indices])
        grad_outputs = (
            weights["output"][:, None] * grad_step_logits[:, None]
            + weights["attention"][:, None] * grad_scores[:, None]
        )
        grad_states = np.stack(
            [grad_outputs[:, :hidden_size], grad_outputs[::-1, hidden_size:]], axis=1
        )

        # Derivatives of each state with respect to its pre-activations. Only backpropagation through time needs a loop.
        candidate_deriv = update * (1 - candidate**2)
        gate_derivs = [
            (candidate - prev_states) * update * (1 - update),
            candidate_deriv * h_proj * reset * (1 - reset),
        ]
        grad_x_proj, grad_h_proj = (
            np.stack([*gate_derivs, deriv], axis=2)
            for deriv in (candidate_deriv, candidate_deriv * reset)
        )
        recurrent_transposed = weights["recurrent"].mT.copy()
        grad_carry = 0
        for step in reversed(range(len(grad_states))):
            grad_states[step] += grad_carry
            grad_h_proj[step] *= grad_states[step][:, None]
            grad_carry = grad_states[step] * (
                1 - update[step]
            ) + recurrent_transposed @ grad_h_proj[step].reshape(2, 3 * hidden_size, -1)
        grad_x_proj *= grad_states[:, :, None]
        grad_x_proj, grad_h_proj = (
            grad.reshape(len(grad), 2, 3 * hidden_size, -1)
            for grad in (grad_x_proj, grad_h_proj)
        )

        grad_inputs = weights["input"].mT @ grad_x_proj
        grad_weights = {
            "input": (grad_x_proj @ inputs.mT).sum(axis=0),
            "recurrent": (grad_h_proj @ prev_states.mT).sum(axis=0),
            "bias": grad_x_proj.sum(axis=0).sum(axis=2, keepdims=True),
            "attention": np.einsum("sw,sfw->f", grad_scores, states),
            "output": np.einsum("sw,sfw->f", grad_step_logits, states),
            "offset": grad_logits.sum(keepdims=True),
        }
        return grad_weights, grad_inputs[:, 0] + grad_inputs[::-1, 1]


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.stack([sequence, sequence[::-1]], axis=1))


class Adam:
    """Adam (Kingma and Ba, 2015) with one second moment per array, which keeps updates to rare embeddings small."""

    def __init__(self, weights: Weights):
        self.weights, self.steps = weights, 0
        self.means = {name: np.zeros_like(value) for name, value in weights.items()}
        self.squares = dict.fromkeys(weights, 0.0)

    def step(
        self, gradients: Weights, learning_rate: float, sparse_rows: Weights
    ) -> None:
        """Update the weights in place. The entry with the largest gradient changes by about ``learning_rate``.

        For arrays listed in ``sparse_rows``, the gradient covers only the given rows, and only those are updated.
        """
        self.steps += 1
        for name, gradient in gradients.items():
            rows = sparse_rows.get(name, slice(None))
            self.means[name][rows] = mean = (
                0.9 * self.means[name][rows] + 0.1 * gradient
            )
            self.squares[name] += 0.02 * (
                float(np.abs(gradient).max(initial=0)) ** 2 - self.squares[name]
            )
            scale = (self.squares[name] / (1 - 0.98**self.steps)) ** 0.5 + 1e-8
            self.weights[name][rows] -= (
                learning_rate / (1 - 0.9**self.steps) / scale * mean
            )
