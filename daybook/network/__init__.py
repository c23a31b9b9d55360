"""Graph analytics on accounts, where each posting is a directed edge from its debit to its credit account.

Hub accounts cause skew, so every join on an account goes through ``SkewedFacts``. Each iteration is
checkpointed to keep the query plan short and limit recomputation after executor loss to one step.
"""
