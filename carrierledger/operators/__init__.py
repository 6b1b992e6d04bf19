"""DataFrame operators: marts, revenue integrity, receivables, treasury, forecasting, rating, assurance, quality and metrics."""
