"""Column expressions for prices, dates, text and shop pages."""
