"""Graph analytics on users, products and categories.

The iterative algorithms write each iteration's state to the shared checkpoint directory. This truncates
lineage and limits recomputation after an executor failure to one iteration.
"""
