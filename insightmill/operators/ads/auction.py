"""The only sequential step of ad placement: each query's winner depends on the spend on earlier queries.

Amounts are in integer cents, so charges are exact.
"""

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Each rule scores an offer from its bid and its advertiser's remaining and total budget, given as scalars or arrays.
# ``msvv`` uses the discount from Mehta, Saberi, Vazirani and Vazirani (2007).
PRIORITY_FUNCTIONS = {
    "greedy": lambda bid, remaining, budget, exp: bid,
    "balance": lambda bid, remaining, budget, exp: remaining,
    "msvv": lambda bid, remaining, budget, exp: bid
    / 100
    * (1 - exp((budget - remaining) / budget - 1)),
}
RULES = tuple(PRIORITY_FUNCTIONS)


def validate_rules(rules: Sequence[str]) -> None:
    """Raise ValueError if ``rules`` is empty or contains an unknown rule."""
    if not rules or set(rules) - set(RULES):
        raise ValueError(
            f"unknown placement rule in {list(rules)}; choose from {', '.join(RULES)}"
        )


class Auction:
    """Allocates queries to ``offers`` whose remaining budget covers their bid.

    ``offers`` has the columns keyword, line_no, advertiser_id and, in cents, bid, budget and left.
    Queries are given as indices into ``keywords``, and every run starts from the opening budgets.
    """

    def __init__(self, offers: pa.Table, rule: str):
        tie_breakers = [("advertiser_id", "ascending")] if rule == "balance" else []
        tie_breakers += [("bid", "descending"), ("line_no", "ascending")]
        self.offers = offers.sort_by([("keyword", "ascending"), *tie_breakers])
        self.priority = PRIORITY_FUNCTIONS[rule]
        keywords = self.offers["keyword"].combine_chunks().dictionary_encode()
        self.keywords = keywords.dictionary
        self.starts = np.searchsorted(
            keywords.indices, np.arange(len(self.keywords) + 1)
        )
        _, first_rows, self.owners = np.unique(
            self.offers["advertiser_id"], return_index=True, return_inverse=True
        )
        self.bids, self.budgets, balances = (
            self.offers[name].to_numpy() for name in ("bid", "budget", "left")
        )
        self.opening = balances[first_rows]

    def sell(
        self, keyword_indices: Iterable[int]
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield the query position, the winning row in ``offers``, the price and the remaining budget for each sale.

        Priorities never increase, so each keyword's heap is updated lazily from the top, and a keyword with many
        bidders costs little more than one with few.
        """
        offers = enumerate(
            zip(self.owners.tolist(), self.bids.tolist(), self.budgets.tolist())
        )
        unscored_entries = [(-math.inf, row, *offer) for row, offer in offers]
        heaps = [
            unscored_entries[start:stop]
            for start, stop in zip(self.starts, self.starts[1:])
        ]
        balances = self.opening.tolist()
        priority = self.priority
        for position, keyword_index in enumerate(keyword_indices):
            heap = heaps[keyword_index]
            while heap:
                cached_key, row, advertiser, bid, budget = heap[0]
                remaining = balances[advertiser]
                if remaining < bid:
                    heapq.heappop(heap)
                elif (
                    current_key := -priority(bid, remaining, budget, math.exp)
                ) != cached_key:
                    heapq.heapreplace(heap, (current_key, row, advertiser, bid, budget))
                else:
                    balances[advertiser] = remaining - bid
                    yield position, row, bid, remaining - bid
                    break

    def revenue_in_lockstep(self, steps: Iterable[np.ndarray], num_runs: int) -> int:
        """Return the total revenue of independent runs. Each step holds one query per run, or -1 for none.

        Scoring is vectorized across a keyword's offers and all runs, which is faster unless some keyword has a very
        large number of offers.
        """
        rows = self.starts[:, None] + np.arange(np.diff(self.starts).max())
        rows[rows >= np.append(self.starts[1:], 0)[:, None]] = -1
        advertisers = self.owners[rows]
        budgets = self.budgets[rows].astype(float)
        bids = np.where(rows < 0, self.opening.max() + 1.0, self.bids[rows])
        balances = np.tile(self.opening.astype(float), num_runs)
        account_offsets = np.arange(num_runs)[:, None] * len(self.opening)
        offer_offsets = np.arange(num_runs) * rows.shape[1]
        for keyword_indices in steps:
            accounts = advertisers.take(keyword_indices, axis=0) + account_offsets
            bid = bids.take(keyword_indices, axis=0)
            remaining = balances.take(accounts)
            scores = self.priority(
                bid, remaining, budgets.take(keyword_indices, axis=0), np.exp
            ) * (bid <= remaining)
            winners = scores.argmax(axis=1) + offer_offsets
            balances[accounts.take(winners)] -= bid.take(winners) * (
                scores.take(winners) > 0
            )
        return int((np.tile(self.opening, num_runs) - balances).sum())
