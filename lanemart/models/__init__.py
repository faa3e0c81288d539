"""Predictive models. Each trains only on earlier dates, so it can be evaluated on later ones."""
