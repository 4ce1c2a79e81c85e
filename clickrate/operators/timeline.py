"""The per-IP tick transition of the detector, shared by table and stream mode.

At each tick ``t`` (a multiple of ``slide_s``) and for one IP:

1. if an entry written earlier has ``detected_at < t < expires_at``, or a
   seeded registry row has ``detected_at <= t < expires_at``, the pane at
   ``t`` is discarded for good and nothing else happens;
2. otherwise the pane at ``t`` (if any) is kept, and the kept panes with
   ``t - window < tick <= t`` are merged;
3. if there are none, nothing happens; if the merge breaks the rule, the
   entry ``(detected_at=t, last_seen, expires_at=t+ttl)`` is written.

Detection clears no pane, so an IP can be flagged on a tick where it sent
nothing.  The state can only change when a pane enters, a pane leaves, or a
suppression starts or ends, so only those ticks are evaluated; the ticks in
between repeat the last evaluation.  Work per IP is therefore proportional to
its panes (at most one per tick), never to its events.

Times are integer microseconds; ticks and event times are whole seconds.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections import deque
from dataclasses import dataclass, field

import numpy as np

from clickrate.rule import Rule

US = 1_000_000


@dataclass
class IpState:
    """Everything the transition keeps for one IP between calls."""

    ticks: list[int] = field(default_factory=list)  # pane ticks, ascending, not yet left the window
    counts: list[int] = field(default_factory=list)
    firsts: list[int] = field(default_factory=list)
    lasts: list[int] = field(default_factory=list)
    kept: list[bool] = field(default_factory=list)  # per pane: kept (True) or still pending (False)
    seed_det: list[int] = field(default_factory=list)
    seed_exp: list[int] = field(default_factory=list)
    last_det: int | None = None
    last_exp: int | None = None
    done_until: int | None = None  # last tick evaluated


@dataclass
class Output:
    entries: list[tuple[int, int, int]] = field(default_factory=list)  # (detected_at, last_seen, expires_at)
    runs: list[tuple[int, int, int, int, int, bool]] = field(default_factory=list)  # (tick, end, n, first, last, flagged)
    suppressed: list[tuple[int, int]] = field(default_factory=list)  # (tick, events)
    slide_us: int = US

    @property
    def windows(self) -> list[tuple[int, int, int, int, bool]]:
        """The evaluated window of every tick: a run repeats one from its tick up to (not including) its end."""
        return [(t, *window) for start, end, *window in self.runs for t in range(start, end, self.slide_us)]


def merged_spans(spans) -> tuple[list[int], list[int]]:
    """Starts and ends of the disjoint periods that half-open ``spans`` cover, in order."""
    starts: list[int] = []
    ends: list[int] = []
    for start, end in sorted(spans):
        if start >= end:
            continue
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def _ceil_tick(t: int, slide_us: int) -> int:
    return -((-t) // slide_us) * slide_us


def add_panes(state: IpState, ticks, counts, firsts, lasts, slide_us: int) -> None:
    """Merge new pane statistics into the pending panes (same tick: merged)."""
    index = {t: i for i, t in enumerate(state.ticks)}
    for t, n, lo, hi in zip(ticks, counts, firsts, lasts):
        t, n, lo, hi = int(t), int(n), int(lo), int(hi)
        if state.done_until is not None and t <= state.done_until:
            # The tick is already closed (the input ran later than the
            # stream's allowed disorder): count the pane at the first open tick
            # rather than lose it.
            t = state.done_until + slide_us
        i = index.get(t)
        if i is None:
            index[t] = len(state.ticks)
            state.ticks.append(t)
            state.counts.append(n)
            state.firsts.append(lo)
            state.lasts.append(hi)
            state.kept.append(False)
        else:
            state.counts[i] += n
            state.firsts[i] = min(state.firsts[i], lo)
            state.lasts[i] = max(state.lasts[i], hi)
    order = sorted(range(len(state.ticks)), key=state.ticks.__getitem__)
    for name in ("ticks", "counts", "firsts", "lasts", "kept"):
        values = getattr(state, name)
        setattr(state, name, [values[i] for i in order])


def advance(state: IpState, rule: Rule, until: int, want_windows: bool = False, want_suppressed: bool = False) -> Output:
    """Evaluate every tick up to and including ``until``; return what was written.

    ``until`` may be far in the future (end of input): the evaluation stops
    by itself once no pane is left in the window and no suppression is open.
    """
    slide_us = rule.slide_s * US
    window_us = rule.window_s * US
    ttl_us = rule.ttl_s * US
    out = Output(slide_us=slide_us)
    start = state.done_until

    listed_from, listed_until = merged_spans(zip(state.seed_det, state.seed_exp))
    heap: list[int] = []

    def push(t: int) -> None:
        if (start is None or t > start) and t <= until:
            heapq.heappush(heap, t)

    pane_at = {}
    for i, t in enumerate(state.ticks):
        pane_at[t] = i
        if not state.kept[i]:
            push(t)
        push(t + window_us)
    for time in (*listed_from, *listed_until):
        push(_ceil_tick(time, slide_us))
    if state.last_exp is not None:
        push(_ceil_tick(state.last_exp, slide_us))

    kept = deque(i for i, k in enumerate(state.kept) if k)
    if want_windows and kept and start is not None:
        # The last call wrote this window up to ``start``; it goes on from there.
        push(start + slide_us)
    discarded = set()
    while heap:
        t = heapq.heappop(heap)
        while heap and heap[0] == t:
            heapq.heappop(heap)
        listing = bisect_right(listed_from, t) - 1
        suppressed = (state.last_det is not None and state.last_det < t < state.last_exp) or (
            listing >= 0 and t < listed_until[listing]
        )
        i = pane_at.get(t)
        if i is not None and not state.kept[i] and i not in discarded:
            if suppressed:
                discarded.add(i)
                if want_suppressed:
                    out.suppressed.append((t, state.counts[i]))
            else:
                state.kept[i] = True
                kept.append(i)
        state.done_until = t
        if suppressed:
            continue
        while kept and state.ticks[kept[0]] <= t - window_us:
            kept.popleft()
        if not kept:
            continue
        n = sum(state.counts[j] for j in kept)
        lo = min(state.firsts[j] for j in kept)
        hi = max(state.lasts[j] for j in kept)
        span_s = hi // US - lo // US
        flagged = n >= rule.min_events and n * rule.window_s > rule.threshold * span_s
        if flagged:
            state.last_det, state.last_exp = t, t + ttl_us
            out.entries.append((t, hi, t + ttl_us))
            push(_ceil_tick(t + ttl_us, slide_us))
        if want_windows:
            if flagged:
                out.runs.append((t, t + slide_us, n, lo, hi, True))
            else:
                # The ticks up to the next evaluated one repeat this window;
                # with a finite ``until`` the caller asks for windows only
                # once the input is complete.
                stop = heap[0] if heap else until + slide_us
                out.runs.append((t, min(stop, until + slide_us), n, lo, hi, False))

    if until is not None and (state.done_until is None or state.done_until < until):
        state.done_until = until
    # Forget panes that have left the window and panes discarded for good.
    keep = [
        j
        for j in range(len(state.ticks))
        if j not in discarded and not (state.kept[j] and state.ticks[j] <= state.done_until - window_us)
    ]
    for name in ("ticks", "counts", "firsts", "lasts", "kept"):
        values = getattr(state, name)
        setattr(state, name, [values[j] for j in keep])
    live = [(d, e) for d, e in zip(listed_from, listed_until) if e > state.done_until]
    state.seed_det = [d for d, _ in live]
    state.seed_exp = [e for _, e in live]
    return out


def run_all(ticks, counts, firsts, lasts, seed_det, seed_exp, rule: Rule, want_windows=False, want_suppressed=False) -> Output:
    """Table mode: all panes and seeded rows of one IP, evaluated to the end."""
    state = IpState(seed_det=[int(x) for x in seed_det], seed_exp=[int(x) for x in seed_exp])
    order = np.argsort(np.asarray(ticks, dtype=np.int64), kind="stable")
    add_panes(
        state,
        np.asarray(ticks, dtype=np.int64)[order],
        np.asarray(counts, dtype=np.int64)[order],
        np.asarray(firsts, dtype=np.int64)[order],
        np.asarray(lasts, dtype=np.int64)[order],
        rule.slide_s * US,
    )
    return advance(state, rule, until=2**62, want_windows=want_windows, want_suppressed=want_suppressed)
