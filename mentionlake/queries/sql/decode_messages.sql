WITH $pages,
$feeds
$message_statuses
