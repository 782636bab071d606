"""Business reports over typed order lines.

Unless documented otherwise, all rows are included, even duplicates; keys are matched exactly and
null forms its own group; monetary amounts remain exact decimals; and ratios are rounded once, half
away from zero.
"""
