"""Stream processing of sales line and freight load files that arrive between warehouse runs."""
