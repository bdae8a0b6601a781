"""The billing model: from corrected charge documents to contract totals and statements."""
