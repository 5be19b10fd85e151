"""Rule thresholds and execution limits, in one frozen object."""

from dataclasses import dataclass


@dataclass(frozen=True)
class RuleConfig:
    """Thresholds of the four detection rules; every comparison is inclusive.

    volume_spike_ratio: a trade whose quantity is at least this multiple of its trader's mean
        quantity in the run trips the volume-spike rule.
    spoofing_quantity: orders of at least this many shares, on either side, trip the size rule.
    price_deviation_pct: a price at least this many percent away from its symbol's mean price in
        the run trips the off-market rule.
    use_label_rule: count the sender's own suspicious label as a fourth rule; switch off for
        feeds without labels.
    max_broadcast_rows: per-group statistics with at most this many rows are broadcast to the
        trades; larger ones are joined with a shuffle.
    """

    volume_spike_ratio: float = 5.0
    spoofing_quantity: int = 50_000
    price_deviation_pct: float = 20.0
    use_label_rule: bool = True
    max_broadcast_rows: int = 2_000_000

    def __post_init__(self) -> None:
        if not self.volume_spike_ratio > 0:
            raise ValueError("volume_spike_ratio must be positive")
        if not self.spoofing_quantity > 0:
            raise ValueError("spoofing_quantity must be positive")
        if not self.price_deviation_pct >= 0:
            raise ValueError("price_deviation_pct must not be negative")
        if self.max_broadcast_rows < 0:
            raise ValueError("max_broadcast_rows must not be negative")


DEFAULT_RULES = RuleConfig()
