"""Predictive models: BG/NBD for purchases and dropout, Gamma-Gamma for order value."""
