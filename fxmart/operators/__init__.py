"""Relational operators: filters, load-time checks, currency conversion, metrics and merge."""
