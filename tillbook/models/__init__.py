"""Models trained on order lines.

Predictive models are trained on lines before a cutoff date and evaluated against a naive baseline
on lines from that date onward.
"""
