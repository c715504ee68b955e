-- The roster report of every month end in the packaged range, each dated.
{monthly_reports}
