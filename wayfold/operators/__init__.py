"""Skew-resistant DataFrame operators on track points that stay parallel when one trip holds most of the rows."""
