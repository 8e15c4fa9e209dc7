"""Reports on users, products and traffic.

Unless documented otherwise, `events` is a DataFrame of silver-layer rows. Some reports sort each
session's events in a single task, which is safe because of the session cap; filter a table loaded in
multiple batches with `drop_oversized_sessions` first. Events per user, product, category and date are
unbounded, so they are aggregated or bucketed before sorting.
"""
