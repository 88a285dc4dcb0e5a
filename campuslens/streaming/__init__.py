"""Structured Streaming forms of the reports and feed operators.

Bounded runs use ``trigger(availableNow=True)``: the query processes every file present when
it starts, in as many micro-batches as the source limits allow, and stops. Every query keeps
a checkpoint, so a stopped run resumes where it left off and a later run picks up only new
files.
"""
