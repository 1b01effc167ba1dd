"""Gold layer: five fixed-grain tables that serve reports and ad hoc questions."""
