"""Column expressions shared by the operators."""

from linewise.functions.columns import *
