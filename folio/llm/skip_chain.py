"""A skip-chain conditional random field over the mentions of a document.

Every mention has one of a few labels. Its own features speak for a label,
and so do its neighbours: the mention next to it in the text, and distant
mentions that look alike. Loopy message passing weighs all of it, so one
certain mention settles the label of its look-alikes in the whole document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

CHAIN, SKIP = 0, 1


@dataclass
class FieldModel:
    """Log potentials: per feature and label, and per kind of link and pair of labels."""

    features: dict[str, np.ndarray]
    links: np.ndarray

    def own(self, features: Sequence[str]) -> np.ndarray:
        """What a mention's features say about each label; unknown ones say nothing."""
        return sum((self.features[f] for f in features if f in self.features), np.zeros(self.links.shape[1]))


def fit_field(patterns: Sequence[tuple[Sequence[str], Sequence[Sequence[float]], int, float]], n_labels: int,
              agreement: float = 5.0, penalty: float = 1.0, steps: int = 400) -> FieldModel:
    """Fit by pseudo-likelihood: each mention's label given its features and
    its neighbours' labels.

    A pattern is a mention's features, the number of its neighbours per kind
    of link and label, its label, and how often all this occurs. Weights are
    drawn towards 0, those of look-alikes towards ``agreement`` on equal
    labels, so the field keeps labels consistent even if the patterns hold
    few look-alikes.
    """
    names = sorted({f for features, *_ in patterns for f in features})
    place = {name: i for i, name in enumerate(names)}
    owner = np.repeat(np.arange(len(patterns)), [len(p[0]) for p in patterns])
    used = np.array([place[f] for features, *_ in patterns for f in features], "int64")
    near = np.array([p[1] for p in patterns], float).reshape(len(patterns), 2, n_labels)
    label = np.array([p[2] for p in patterns], "int64")
    times = np.array([p[3] for p in patterns], float)
    prior = np.stack([np.zeros((n_labels, n_labels)), agreement * np.eye(n_labels)])
    weights, links = np.zeros((len(names), n_labels)), prior.copy()
    # Per-weight step lengths (Adagrad) suit features of very different frequency.
    seen_weights, seen_links = np.full_like(weights, 1e-8), np.full_like(links, 1e-8)
    for _ in range(steps if patterns else 0):
        scores = np.einsum("pkl,klm->pm", near, links)
        np.add.at(scores, owner, weights[used])
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        chance[np.arange(len(label)), label] -= 1
        error = chance * times[:, None]
        slope = penalty * weights
        np.add.at(slope, used, error[owner])
        link_slope = np.einsum("pkl,pm->klm", near, error)
        link_slope = (link_slope + link_slope.transpose(0, 2, 1)) / 2 + penalty * (links - prior)
        seen_weights += slope ** 2
        seen_links += link_slope ** 2
        weights -= 0.5 * slope / np.sqrt(seen_weights)
        links -= 0.5 * link_slope / np.sqrt(seen_links)
    return FieldModel(dict(zip(names, weights)), links)


def label_chances(model: FieldModel, own: np.ndarray, links: Sequence[tuple[int, int, int]], rounds: int = 20) -> np.ndarray:
    """Each mention's probability per label, by loopy sum-product.

    ``own`` holds a row of log potentials per mention, ``links`` its pairs
    (first, second, kind). All messages are renewed at once, for a fixed
    number of rounds, so a document's result doesn't depend on the others in
    the same call.
    """
    if not len(links):
        belief = own
    else:
        first, second, kind = np.array(links, "int64").T
        source, target = np.concatenate([first, second]), np.concatenate([second, first])
        back = np.roll(np.arange(len(source)), len(first))
        pair = model.links[np.concatenate([kind, kind])]
        messages = np.zeros((len(source), own.shape[1]))
        for _ in range(rounds):
            belief = own.copy()
            np.add.at(belief, target, messages)
            sent = (belief[source] - messages[back])[:, :, None] + pair
            top = sent.max(axis=1, keepdims=True)
            new = np.log(np.exp(sent - top).sum(axis=1)) + top[:, 0]
            messages = (messages + new - new.max(axis=1, keepdims=True)) / 2
        belief = own.copy()
        np.add.at(belief, target, messages)
    chance = np.exp(belief - belief.max(axis=1, keepdims=True))
    return chance / chance.sum(axis=1, keepdims=True)
