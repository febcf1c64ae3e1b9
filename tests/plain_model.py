"""Brute-force reference click model using dictionaries, a dense matrix and Newton's method."""

from collections import Counter

import numpy as np

from tests.helpers import read_table_rows

INTEGER = "int_feature_1"
ZONE = "categorical_feature_2"
COUNTRY = "categorical_feature_3"


def bucketize(value):
    return sum((-1 if value is None else value) >= b for b in (0.49, 0.99, 1.74, 2.865))


def vocabulary(rows, columns=(ZONE, COUNTRY), threshold=100):
    """Map each ``(column, token)`` that occurs at least ``threshold`` times to its id."""
    token_ids = {}
    for column in columns:
        counts = Counter(row[column] for row in rows if row[column])
        frequent_tokens = [
            (n, token.encode()) for token, n in counts.items() if n >= threshold
        ]
        for index, (_, token) in enumerate(sorted(frequent_tokens, reverse=True)):
            token_ids[column, token.decode()] = index
    return token_ids


def get_active_slots(
    row, token_ids, numeric_columns=(INTEGER,), categorical_columns=(ZONE, COUNTRY)
):
    """Return the active ``(feature, slot)`` pairs for a raw row."""
    slots = [("bias", 0), *((name, bucketize(row[name])) for name in numeric_columns)]
    encoded = (
        (name, token_ids.get((name, row[name] or None), -1))
        for name in categorical_columns
    )
    return slots + [(name, index % 10_000) for name, index in encoded if index >= 0]


def get_encoded_active_slots(value, zone_id, country_id):
    token_ids = {(ZONE, "token"): zone_id, (COUNTRY, "token"): country_id}
    return get_active_slots(
        {INTEGER: value, ZONE: "token", COUNTRY: "token"}, token_ids
    )


def deployed(data_dir):
    """Return the token ids and weights of the latest export."""
    weights, tokens = (
        read_table_rows(data_dir, f"export_{name}")
        for name in ("weights", "vocabulary")
    )
    latest_id = max(row["export_id"] for row in weights)
    return (
        {
            (r["feature"], r["token"]): r["token_index"]
            for r in tokens
            if r["export_id"] == latest_id
        },
        {
            (r["feature"], r["slot"]): r["weight"]
            for r in weights
            if r["export_id"] == latest_id
        },
    )


class Examples:
    """Labelled examples, each represented as a list of active slots."""

    def __init__(self, slots, labels):
        self.slots = slots
        self.labels = np.array(labels, float)

    @classmethod
    def of(cls, rows, token_ids, *features):
        rows = [row for row in rows if row["clicked"] in (0, 1)]
        return cls(
            [get_active_slots(row, token_ids, *features) for row in rows],
            [row["clicked"] for row in rows],
        )

    def support(self):
        return Counter(slot for slots in self.slots for slot in slots)

    def logits(self, weights):
        return np.array(
            [sum(weights.get(slot, 0.0) for slot in slots) for slots in self.slots]
        )

    def probabilities(self, weights):
        return 1 / (1 + np.exp(-self.logits(weights)))

    def losses(self, weights):
        logits = self.logits(weights)
        return np.logaddexp(0, logits) - self.labels * logits

    def objective(self, weights, l2=60):
        squared_norm = sum(
            weight**2 for (feature, _), weight in weights.items() if feature != "bias"
        )
        return self.losses(weights).sum() + l2 / 2 * squared_norm

    def minimiser(self, l2=60):
        slot_indices = {slot: index for index, slot in enumerate(self.support())}
        matrix = np.zeros((len(self.slots), len(slot_indices)))
        for row, slots in enumerate(self.slots):
            matrix[row, [slot_indices[slot] for slot in slots]] = 1
        penalty = np.array(
            [0 if feature == "bias" else l2 for feature, _ in slot_indices]
        )
        weights = np.zeros(len(slot_indices))
        for _ in range(12):
            predicted = 1 / (1 + np.exp(-matrix @ weights))
            hessian = (matrix.T * (predicted * (1 - predicted))) @ matrix + np.diag(
                penalty
            )
            gradient = matrix.T @ (predicted - self.labels) + penalty * weights
            weights -= np.linalg.solve(hessian, gradient)
        return dict(zip(slot_indices, weights))


def roc_auc(logits, labels):
    negatives = np.sort(logits[labels == 0])
    positives = logits[labels == 1]
    if not len(negatives) or not len(positives):
        return None
    doubled_ranks = np.searchsorted(negatives, positives) + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.sum() / 2 / len(negatives) / len(positives)


def split(rows, name):
    """Return the rows in the named split that have a non-null label."""
    return [row for row in rows if row["split"] == name and row["clicked"] is not None]


def report_to_examples(report):
    """Convert report rows to click log rows, expanding rows with multiple conversions."""
    examples = []
    for row in report:
        has_multiple_conversions = (row["conversions"] or 0) > 1
        example = row | {
            "clicked": 1 if has_multiple_conversions else row["conversions"],
            INTEGER: -1 if row["impressions"] is None else row["impressions"],
            ZONE: "" if row["zone_id"] is None else str(row["zone_id"]),
            COUNTRY: row["geo"] or "",
        }
        examples += [example] * (
            row["conversions"] + 1 if has_multiple_conversions else 1
        )
    return examples
