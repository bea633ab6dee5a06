"""Company financial analysis for a whole market in one Spark job.

The package turns filing indexes and statement workbooks into tidy statement
facts, merges overlapping annual reports into multi-year statements, projects
them forward at each company's revenue growth, and derives inflation, the
risk-free rate, market returns, beta and CAPM expected returns from price and
macroeconomic tables. Every function takes and returns DataFrames; the ticker
is a column, never a constructor argument.
"""

__version__ = "0.1.0"
