"""Spark-native comparison of protein abundance between paired conditions.

Composable DataFrame operators for differential expression, sample structure,
gene-set over-representation, interaction networks and sequence motifs, plus
jobs that run them per study over tables of any size.
"""

__version__ = "0.1.0"
