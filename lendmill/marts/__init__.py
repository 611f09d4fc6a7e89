"""DataFrame transformations that build the warehouse's dimensions, facts and reports."""
